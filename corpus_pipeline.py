"""Prepare a corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, data folder) and returns the documents that it
keeps; the last returns places in sequences.  ``run`` writes what a stage
returns to shared storage and gives the next one the written table, so lost
executors cost one stage's work at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, line_dedup, near_duplicates, packing, toxicity
from ledgerflow.llm.queries import held_out, table
from ledgerflow.runtime import cut_lineage


def with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` keeps of ``docs``, with all columns as they were but ``text``.

    The stage sees other names for columns that it doesn't need, so none can clash with those it adds itself.
    """
    names = [c if c in ("doc_id", "text", "source") else f"_column{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(names).toDF(*docs.columns)


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't find toxic; those without text stay, and so do repeated rows."""
    labels = table(spark, folder, "labels").where(~held_out(5))
    return with_own_columns(docs, lambda own: toxicity.score_toxicity(own, labels).where("predicted = 0"))


def without_spread_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines and passages that others hold as well; each stays where it stands first.

    Documents left without text go, those that had none stay.  ``n_chars`` counts the text that is left.
    """
    left = with_own_columns(docs, line_dedup.remove_spread_lines)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Of equal rows, one stays; documents without words are linked with nothing.
    """
    return with_own_columns(docs, near_duplicates.keep_one_of_each)


def without_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark; those without words stay."""
    benchmark = table(spark, folder, "benchmark")
    return with_own_columns(docs, lambda own: decontaminate.find_passages(own, benchmark).where(~decontaminate.contaminated()))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in sequences of 2,048; one without text has its end mark alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_spread_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
