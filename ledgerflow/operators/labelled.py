"""Labelled training rows: label filter, expense-type keys, key profiles, gates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.defaults import allowed_classes
from ledgerflow.functions.scalars import is_blank
from ledgerflow.functions.text import tokens
from ledgerflow.operators.mapping import with_first_wins
from ledgerflow.sources.tables import training_once


def filter_labelled(training: DataFrame, market_params: DataFrame | None = None) -> DataFrame:
    """Rows whose label is present, not blank, and exactly an allowed class of the market.

    The membership test is exact (no trimming, case-sensitive), so
    ' Deductible' and 'deductible' are dropped.  ``market_params`` (market,
    allowed_classes array) may give each market its own classes; markets
    without a row there train nothing.
    """
    label = F.col("tax_category")
    if market_params is not None:
        params = F.broadcast(market_params.select(F.col("market").alias("_p_market"),
                                                  F.col("allowed_classes").alias("_p_classes")))
        joined = training.join(params, training["market"] == params["_p_market"])
        return (joined.filter(label.isNotNull() & ~is_blank(label) & F.array_contains("_p_classes", label))
                .drop("_p_market", "_p_classes"))
    return training.filter(label.isNotNull() & ~is_blank(label)
                           & F.array_contains(allowed_classes("market"), label))


def with_expense_type(training: DataFrame, amap: DataFrame, process_types: Sequence[str] | DataFrame) -> DataFrame:
    """Training rows once per row_id with their first-wins expense type ('' when none)."""
    return with_first_wins(training_once(training), amap, process_types)


def keyed_training_rows(training: DataFrame, amap: DataFrame, process_types: Sequence[str],
                        market_params: DataFrame | None = None) -> DataFrame:
    """Rows that train models: once per row_id, allowed label, non-blank expense type.

    ``key`` is the expense type as stored; ``class`` is the label.  With
    ``market_params`` (market, process_types, allowed_classes) each market
    uses its own process types and classes.
    """
    cols = ["row_id", "market", "gl_account", "journal_text", "tax_category"]
    types = market_params if market_params is not None else process_types
    rows = with_expense_type(filter_labelled(training.select(*cols), market_params), amap, types)
    return (rows.filter(~is_blank("expense_type"))
            .withColumn("key", F.col("expense_type"))
            .withColumn("class", F.col("tax_category")))


def composite_key(rows: DataFrame, key_cols: Sequence[str], sep: str = "_") -> DataFrame:
    """``key`` = the key columns in order, nulls as '', joined with ``sep``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]
    key = parts[0] if len(parts) == 1 else F.concat_ws(sep, *parts)
    return rows.withColumn("key", key)


def key_profile(rows: DataFrame) -> DataFrame:
    """Per (market, key): rows, distinct classes, smallest class size and derived flags.

    Two small aggregates (per class, then per key) with partial aggregation,
    so a key holding most rows does not land in one task.
    """
    per_class = rows.groupBy("market", "key", "class").agg(F.count("*").alias("n_c"))
    prof = per_class.groupBy("market", "key").agg(
        F.sum("n_c").alias("n_rows"), F.count("*").alias("n_classes"), F.min("n_c").alias("min_class_rows"))
    return (prof
            .withColumn("stratified", (F.col("n_classes") > 1) & (F.col("min_class_rows") >= 5))
            .withColumn("single_class", F.col("n_classes") == 1))


def vocab_gates(rows: DataFrame, seasonal: Iterable[str]) -> DataFrame:
    """Per (market, key): whether any row has a token and whether all raw texts are blank."""
    seasonal = list(seasonal)
    g = rows.groupBy("market", "key").agg(
        F.bool_or(F.size(tokens("journal_text", seasonal)) > 0).alias("has_token"),
        F.bool_and(is_blank("journal_text")).alias("all_raw_blank"))
    return g.withColumn("result", F.when(~F.col("has_token"), "skipped_vocab")
                        .when(F.col("all_raw_blank"), "skipped_empty_text").otherwise("ok"))


def key_types(rows: DataFrame, seasonal: Iterable[str]) -> DataFrame:
    """Per (market, key): n_rows, type (skipped_vocab / single_class / trained), class_found.

    One aggregate computes every per-key fact the training report needs.
    """
    seasonal = list(seasonal)
    per_class = (rows.groupBy("market", "key", "class")
                 .agg(F.count("*").alias("n_c"),
                      F.bool_or(F.size(tokens("journal_text", seasonal)) > 0).alias("tok")))
    k = per_class.groupBy("market", "key").agg(
        F.sum("n_c").alias("n_rows"), F.count("*").alias("n_classes"),
        F.min("n_c").alias("min_class_rows"), F.bool_or("tok").alias("has_token"),
        F.min("class").alias("any_class"))
    kind = (F.when(~F.col("has_token"), "skipped_vocab")
            .when(F.col("n_classes") == 1, "single_class").otherwise("trained"))
    return (k.withColumn("type", kind)
            .withColumn("stratified", (F.col("n_classes") > 1) & (F.col("min_class_rows") >= 5))
            .withColumn("class_found", F.when(F.col("type") == "single_class", F.col("any_class")))
            .drop("any_class"))
