"""80/20 hold-out split and evaluation of per-key classifiers.

Split: a key with n rows gets ceil(n/5) test rows.  When every class has at
least 5 rows the split is stratified: class c gets floor(n_c/5) test rows
and the remaining test rows go one each to the classes with the largest
fractional part of n_c/5 (ties by class name).  Rows are chosen by the rank
of the MD5 of their id (then the id), so the split depends neither on input order nor on
partitioning.  All quota arithmetic is exact integer arithmetic, and the
ranking never needs a whole key in one task (see ``_first_by_hash``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["market", "key"]


HASH_BUCKET_DIGITS = 3


def row_hash(id_col: str):
    """Hex MD5 of the row id's text: a stable, order-free rank key any SQL engine can reproduce."""
    return F.md5(F.col(id_col).cast("string"))


def _first_by_hash(rows: DataFrame, part: list[str], quota: str, id_col: str) -> DataFrame:
    """Flag ``_pick``: the row is among the first ``quota`` rows of its ``part`` by (hash, id).

    Exact, without ranking a whole part in one task: the leading hex digits
    of the hash split each part into 4096 ordered buckets; bucket sizes (a
    small aggregate) locate the bucket where the quota ends, and only rows
    of that one bucket are ranked individually.
    """
    r = rows.withColumn("_b", F.substring("_h", 1, HASH_BUCKET_DIGITS))
    sizes = r.groupBy(*part, "_b").agg(F.count("*").alias("_nb"), F.first(quota).alias("_q"))
    w = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_nb").over(w), F.lit(0)))
    # Buckets wholly inside the quota, the one bucket it ends in (with how many rows), or none.
    sizes = sizes.withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_nb"), F.col("_q") - F.col("_before"))))
    r = r.join(sizes.select(*part, "_b", "_nb", "_take"), [*part, "_b"])
    partial = (F.col("_take") > 0) & (F.col("_take") < F.col("_nb"))
    rank = F.row_number().over(Window.partitionBy(*part, "_b").orderBy("_h", id_col))
    r = r.withColumn("_pick", F.when(F.col("_take") == F.col("_nb"), True).when(~partial, False)
                     .otherwise(rank <= F.col("_take")))
    return r.drop("_b", "_nb", "_take")


def split(rows: DataFrame, profile: DataFrame, id_col: str) -> DataFrame:
    """Add ``is_test`` to rows (market, key, id, class) of keys in ``profile``.

    ``profile`` has (market, key, n_rows, stratified) per key to split.
    """
    per_class = rows.groupBy(*GROUP, "class").agg(F.count("*").alias("n_c"))
    quotas = per_class.join(profile.select(*GROUP, "n_rows", "stratified"), GROUP)
    # Remainder rows go to classes with the largest (n_c mod 5), ties by class name;
    # these windows run over the per-class table (a handful of rows per key).
    w = Window.partitionBy(*GROUP).orderBy(F.desc(F.col("n_c") % 5), F.col("class"))
    total_test = F.floor((F.col("n_rows") + 4) / 5)
    floors = F.floor(F.col("n_c") / 5)
    quotas = (quotas
              .withColumn("_floor", floors)
              .withColumn("_rest", total_test - F.sum("_floor").over(Window.partitionBy(*GROUP)))
              .withColumn("_pos", F.row_number().over(w))
              .withColumn("class_quota", F.col("_floor") + F.when(F.col("_pos") <= F.col("_rest"), 1).otherwise(0))
              .withColumn("key_quota", total_test)
              .select(*GROUP, "class", "stratified", "class_quota", "key_quota"))
    r = rows.join(quotas, [*GROUP, "class"]).withColumn("_h", row_hash(id_col))
    strat = _first_by_hash(r.filter(F.col("stratified")), [*GROUP, "class"], "class_quota", id_col)
    plain = _first_by_hash(r.filter(~F.col("stratified")), GROUP, "key_quota", id_col)
    out = strat.unionByName(plain).withColumnRenamed("_pick", "is_test")
    return out.drop("_h", "class_quota", "key_quota", "stratified")


def evaluate(truth_pred: DataFrame) -> DataFrame:
    """Per (market, key, label) precision, recall, F1; macro F1 and accuracy per key.

    ``truth_pred`` has (market, key, class, prediction) per test row.  Labels
    are those occurring as truth or as prediction; undefined ratios are 0.
    """
    tp = truth_pred.withColumn("_hit", (F.col("class") == F.col("prediction")).cast("int"))
    key_acc = tp.groupBy(*GROUP).agg((F.sum("_hit") / F.count("*")).alias("accuracy"))
    by_truth = tp.groupBy(*GROUP, F.col("class").alias("label")).agg(
        F.count("*").alias("support"), F.sum("_hit").alias("tp"))
    by_pred = (tp.filter(F.col("prediction").isNotNull())
               .groupBy(*GROUP, F.col("prediction").alias("label")).agg(F.count("*").alias("n_pred")))
    per = (by_truth.join(by_pred, [*GROUP, "label"], "full")
           .fillna(0, subset=["support", "tp", "n_pred"]))
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    per = per.withColumn("f1", f1)
    per = per.withColumn("macro_f1", F.avg("f1").over(Window.partitionBy(*GROUP)))
    return (per.join(key_acc, GROUP)
            .select(*GROUP, "label", F.col("support").cast("bigint").alias("support"),
                    "precision", "recall", "f1", "macro_f1", "accuracy"))
