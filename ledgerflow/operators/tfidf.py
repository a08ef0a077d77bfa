"""Smoothed tf-idf in relational form, for every (market, key) in one plan.

For a key with n rows, df(t) rows containing term t and tf the count of t in
a row: idf = ln((1+n)/(1+df)) + 1, raw = tf * idf and the weight is raw
divided by the row's L2 norm.  Every key of every market is one group of the
same aggregates, so training all models is one distributed job rather than a
loop over keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import tokens

GROUP = ["market", "key"]


def term_counts(rows: DataFrame, id_col: str, seasonal: Iterable[str],
                text_col: str = "journal_text") -> DataFrame:
    """(market, key, id, term, tf) for every token of every row."""
    seasonal = list(seasonal)
    exploded = rows.select(*GROUP, id_col, F.explode(tokens(text_col, seasonal)).alias("term"))
    return exploded.groupBy(*GROUP, id_col, "term").agg(F.count("*").cast("int").alias("tf"))


def vocabulary(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """(market, key, term, df, idf); n counts every row of the key, with or without terms."""
    n = rows.groupBy(*GROUP).agg(F.count("*").alias("n"))
    df = counts.groupBy(*GROUP, "term").agg(F.count("*").alias("df"))
    return (df.join(n, GROUP)
            .withColumn("idf", F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1)
            .select(*GROUP, "term", "df", "idf"))


def weights(counts: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """(market, key, id, term, tf, idf, weight); terms outside ``vocab`` are ignored.

    The inner join drops unknown terms, so the same function weights training
    rows (all terms known) and rows to score (unknown terms ignored).
    """
    j = counts.join(vocab.select(*GROUP, "term", "idf"), [*GROUP, "term"])
    raw = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(raw * raw).over(Window.partitionBy(*GROUP, id_col)))
    return j.withColumn("weight", raw / norm).select(*GROUP, id_col, "term", "tf", "idf", "weight")
