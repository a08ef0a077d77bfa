"""Multinomial naive Bayes for many classes: each term has a map of its classes, not a column for each class.

The formulas are those of ``naive_bayes``.  Only terms that occur in a class
are stored for it; the others' share of a score follows from the class alone:

    score(c) = log_prior(c) - W * log_norm(c) + sum_t w_t * ln(weight_sum(c, t) + 1)

with w_t the normalised tf-idf weight of term t in the text and W their sum.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.terms import beside_terms, word_counts

# Terms that are sent to all tasks, at most; each comes with all its classes.
COMMON_TERMS = 2**12

@dataclass
class ManyClassModel:
    """One model for each value of ``group``.

    ``terms``: (group, term, df, idf, weights), a map of log weights by class;
    ``classes``: (group, classes), an array of (class, log_prior, log_norm)
    per group, as long as the group has classes.
    """

    group: str
    terms: DataFrame
    classes: DataFrame


def _term_weights(counts: DataFrame, vocabulary: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` (keys, term, tf) of known terms with ``weight``, tf-idf of length 1 for each text."""
    raw = F.col("tf") * F.col("idf")
    length = F.sqrt(F.sum(raw * raw).over(Window.partitionBy(*keys)))
    return counts.join(vocabulary, [keys[0], "term"]).withColumn("weight", raw / length)


def fit(rows: DataFrame, group: str, keep: Callable[[DataFrame], DataFrame]) -> ManyClassModel:
    """Fit a model per ``group`` to ``rows`` (group, id, class, tokens), each with its own id; ``keep`` writes tables that are read again."""
    per_class = rows.groupBy(group, "class").agg(F.count("*").alias("n"))
    totals = per_class.groupBy(group).agg(F.sum("n").alias("n_rows"))
    counts = keep(rows.select(group, "id", "class", F.explode(word_counts("tokens")).alias("w")).select(group, "id", "class", "w.*"))
    vocabulary = keep(counts.groupBy(group, "term").agg(F.count("*").alias("df")).join(totals, group)
                      .select(group, "term", "df", (F.log((1 + F.col("n_rows")) / (1 + F.col("df"))) + 1).alias("idf")))
    sums = keep(_term_weights(counts, vocabulary, [group, "id"]).groupBy(group, "term", "class").agg(F.sum("weight").alias("weight_sum")))
    sizes = vocabulary.groupBy(group).agg(F.count("*").alias("n_terms"))
    of_class = sums.groupBy(group, "class").agg(F.sum("weight_sum").alias("total"))
    entry = F.struct("class", F.log(F.col("n") / F.col("n_rows")).alias("log_prior"),
                     F.log(F.coalesce("total", F.lit(0.0)) + F.col("n_terms")).alias("log_norm"))
    classes = (per_class.join(totals, group).join(sizes, group).join(of_class, [group, "class"], "left")
               .groupBy(group).agg(F.collect_list(entry).alias("classes")))
    weights = sums.groupBy(group, "term").agg(
        F.map_from_entries(F.collect_list(F.struct("class", F.log(F.col("weight_sum") + 1)))).alias("weights"))
    return ManyClassModel(group, keep(weights.join(vocabulary.hint("shuffle_hash"), [group, "term"])), keep(classes))


def predict(texts: DataFrame, model: ManyClassModel) -> DataFrame:
    """``group, id, prediction`` for each of ``texts`` (group, id, tokens) that holds a known term; no two have one id.

    The most probable class wins, the smallest name among equals.  Texts that
    are partitioned by id stay where they are.
    """
    keys = [model.group, "id"]
    words = texts.select(*keys, F.explode(word_counts("tokens")).alias("w")).select(*keys, "w.*")
    found = texts.select(*keys)  # joined by id alone, by which they may be partitioned
    for part, known in zip(("common", "others"), beside_terms(words, model.terms, [model.group, "term"], COMMON_TERMS), strict=True):
        terms = F.collect_list(F.struct((F.col("tf") * F.col("idf")).alias("raw"), "weights"))
        found = found.join(known.groupBy("id").agg(terms.alias(part)).hint("shuffle_hash"), "id", "left")
    none = F.array().cast("array<struct<raw:double,weights:map<string,double>>>")
    found = found.select(*keys, F.concat(F.coalesce("common", none), F.coalesce("others", none)).alias("terms")).where(F.size("terms") > 0)

    def total(value: Callable[[Column], Column]) -> Column:
        return F.aggregate("terms", F.lit(0.0), lambda acc, t: acc + value(t))
    found = found.select(*keys, "terms", total(lambda t: t["raw"]).alias("whole"), F.sqrt(total(lambda t: t["raw"] * t["raw"])).alias("length"))
    # A class that shares no term with the text has its share of the score, too.
    scores = F.transform("classes", lambda c: F.struct(
        ((F.col("whole") * c["log_norm"] - total(lambda t: t["raw"] * F.coalesce(t["weights"][c["class"]], F.lit(0.0)))) / F.col("length")
         - c["log_prior"]).alias("cost"), c["class"].alias("class")))
    return found.join(model.classes, model.group).select(*keys, F.array_min(scores)["class"].alias("prediction"))
