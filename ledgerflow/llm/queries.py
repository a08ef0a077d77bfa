"""Corpus jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    decontaminate, exact_duplicates, line_dedup, markov, near_duplicates, packing, source_divergence, token_files, top_k, toxicity,
)
from ledgerflow.runtime import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC files and read back their places and checksums."""
    files = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), files)
    return token_files.token_checksums(token_files.read_token_files(spark, files))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontaminate.find_passages(table(spark, folder, "documents").select("doc_id", "text"),
                                        table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        decontaminate.contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def documents_without_spread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that have spread over several sites."""
    return line_dedup.remove_spread_lines(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    return top_k.highest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def held_out(folds: int) -> F.Column:
    """One document in ``folds``, picked by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model that has not seen one in ten of them."""
    scored = markov.score_texts(table(spark, folder, "documents"), ~held_out(10))
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    labels = table(spark, folder, "labels").where(~held_out(5))
    scored = toxicity.score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ from one another and which words are typical of them."""
    return source_divergence.compare_sources(table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text, blanks aside."""
    return exact_duplicates.same_texts(table(spark, folder, "documents"))
