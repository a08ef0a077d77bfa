"""Training lines that are probably labelled wrongly: models that never saw them predict another category."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS
from ledgerflow.operators import naive_bayes as NB
from ledgerflow.plans.training import TrainingRun
from ledgerflow.runtime import cut_lineage

GROUP = ["market", "key"]
FOLDS = 5
# Row ids that agree above this many bits are numbered in one task.
RANGE_BITS = 20


def with_fold(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``: the place of the row in its key by ``row_id``, modulo ``folds``.

    One key can hold a large share of all rows, so rows are numbered within
    ranges of ids, and counts per range tell where each range begins.
    """
    ranged = rows.withColumn("_range", F.shiftright("row_id", RANGE_BITS))
    part = [*GROUP, "_range"]
    earlier = Window.partitionBy(*GROUP).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*part).agg(F.count("*").alias("n")).select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.row_number().over(Window.partitionBy(*part).orderBy("row_id")) - 1
    return ranged.join(starts, part).withColumn("fold", (place % folds).cast("int")).drop("_range", "_start")


def out_of_fold_scores(rows: DataFrame, seasonal: Iterable[str], folds: int = FOLDS) -> DataFrame:
    """Score each of ``rows`` (market, key, row_id, class, journal_text, fold) by a model of the other folds of its key.

    All models are fitted in one job: each row trains ``folds`` - 1 of them.
    """
    def model_key(fold: str):
        return F.concat_ws("_", F.col(fold).cast("string"), "key")
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    training = rows.withColumn("model", F.explode(others)).withColumn("key", model_key("model"))
    model = NB.fit(training, "row_id", seasonal, NB.found_classes(rows), keep=cut_lineage)
    scored = NB.score(rows.withColumn("key", model_key("fold")), model, "row_id", seasonal, with_influence=False, carry=["fold", "class"])
    return scored.withColumn("key", F.expr("substring(key, length(string(fold)) + 2)"))


def label_suspects(spark: SparkSession, base_dir: str, process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                   seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS) -> DataFrame:
    """Training rows whose label differs from what models trained without them predict.

    ``confidence`` is the probability of the prediction, ``label_probability``
    that of the label, 0 if no other row trains it.  Only keys with a model
    of several classes are checked.
    """
    run = TrainingRun(spark, base_dir, process_types, seasonal)
    rows = cut_lineage(with_fold(run.trained_rows.select(*GROUP, "row_id", "class", "journal_text")), "folds")
    of_label = F.get(F.filter("probabilities", lambda p: p["class"] == F.col("class")), 0)["probability"]
    return out_of_fold_scores(rows, run.words).where(F.col("prediction") != F.col("class")).select(
        "row_id", *GROUP, F.col("class").alias("tax_category"), "prediction", "confidence", F.coalesce(of_label, F.lit(0.0)).alias("label_probability"))
