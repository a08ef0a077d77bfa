"""Keyed merges: latest record per key, upsert by key, batch validation.

Keys compare null-safely (null equals null) where a key may legitimately be
null; ``<=>`` join keys are still hash-partitioned equi-joins in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def short_key(keys: Sequence[str]) -> Column:
    """Half a SHA-256 digest of string columns, equal when all values are; null equals null.

    It stands for long keys, so that joins and aggregates move 16 bytes.
    """
    parts = [F.coalesce(F.concat(F.length(k).cast("string"), F.lit(":"), k), F.lit("-")) for k in keys]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (nulls grouped together): the row with the largest ``order`` tuple.

    ``max_by`` over a struct is a grouped aggregate with partial aggregation,
    so a key with many records is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``current`` whose key no update has, plus all ``updates`` (one per key).

    Applying the same updates twice gives the same table.
    """
    upd_keys = updates.select(*keys)
    if null_safe:
        kept = current.join(upd_keys, null_safe_condition(current, upd_keys, keys), "left_anti")
    else:
        kept = current.join(upd_keys, list(keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def rejected_batches(records: DataFrame, invalid: str, batch_col: str = "batch_id") -> DataFrame:
    """Distinct batch ids having at least one invalid record."""
    return records.filter(F.col(invalid)).select(batch_col).distinct()


def accepted_records(records: DataFrame, invalid: str, batch_col: str = "batch_id") -> DataFrame:
    """Records of batches without any invalid record (a batch is judged as a whole)."""
    return records.join(rejected_batches(records, invalid, batch_col), batch_col, "left_anti")
