"""Account-mapping filters and lookups.

The mapping assigns an expense type to an account per market and process
type.  Training needs at most one expense type per line (the first mapping
row, smallest ``seq``); scoring restricts lines to mapped accounts; a plain
left join shows every matching mapping row.  Null accounts never match, and
accounts are compared as stored (no trimming or padding).

Joins here are ordinary equi-joins on (market, account): Spark broadcasts the
mapping side when its measured size is small and otherwise shuffles both
sides; AQE splits the partition of a hot account (for example a clearing
account carrying a large share of all lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import is_blank


def filter_mapping(amap: DataFrame, market: str, process_types: Sequence[str]) -> DataFrame:
    """Mapping rows of one market whose process type is in the list (exact)."""
    return amap.filter((F.col("market") == market) & F.col("process_type").isin(list(process_types)))


def browse_mapping(amap: DataFrame, market: str | None = None,
                   process_type_list: str | None = None) -> DataFrame:
    """Optional market equality and optional comma list of process types.

    The list is split on commas, elements trimmed, empty elements dropped.
    """
    out = amap
    if market is not None:
        out = out.filter(F.col("market") == market)
    if process_type_list is not None:
        wanted = [p.strip() for p in process_type_list.split(",") if p.strip()]
        out = out.filter(F.col("process_type").isin(wanted))
    return out


def applicable_mapping(amap: DataFrame, process_types: Sequence[str] | DataFrame) -> DataFrame:
    """Rows usable for lookups: non-null account, process type in the run's list.

    ``process_types`` is one list for every market, or a run-parameter table
    (market, process_types array) giving each market its own list; that
    table has one row per market and is broadcast.
    """
    if isinstance(process_types, DataFrame):
        params = F.broadcast(process_types.select(F.col("market").alias("_p_market"),
                                                  F.col("process_types").alias("_p_types")))
        joined = amap.join(params, amap["market"] == params["_p_market"])
        return (joined.filter(F.col("account").isNotNull() & F.array_contains("_p_types", F.col("process_type")))
                .drop("_p_market", "_p_types"))
    return amap.filter(F.col("account").isNotNull() & F.col("process_type").isin(list(process_types)))


def first_wins_table(amap: DataFrame, process_types: Sequence[str] | DataFrame) -> DataFrame:
    """One row per (market, account): the expense type of the smallest seq.

    A grouped aggregate (partial aggregation before the shuffle) rather than a
    window, so a repeated account never concentrates in one task.
    """
    return (applicable_mapping(amap, process_types)
            .groupBy(F.col("market").alias("_m_market"), F.col("account").alias("_m_account"))
            .agg(F.min_by("expense_type", "seq").alias("_m_expense_type"),
                 F.min("seq").alias("_m_seq")))


def with_first_wins(rows: DataFrame, amap: DataFrame, process_types: Sequence[str] | DataFrame,
                    account_col: str = "gl_account") -> DataFrame:
    """Add ``expense_type`` ('' when none or stored null) and ``map_seq`` (null when none)."""
    fw = first_wins_table(amap, process_types)
    joined = rows.join(fw, (rows["market"] == fw["_m_market"]) & (rows[account_col] == fw["_m_account"]), "left")
    return (joined
            .withColumn("expense_type", F.coalesce(F.col("_m_expense_type"), F.lit("")))
            .withColumn("map_seq", F.col("_m_seq"))
            .drop("_m_market", "_m_account", "_m_expense_type", "_m_seq"))


def mapped_only(rows: DataFrame, amap: DataFrame, process_types: Sequence[str],
                account_col: str = "gl_account") -> DataFrame:
    """Rows whose account is mapped for their market (semi join: no fan-out)."""
    m = applicable_mapping(amap, process_types).select(
        F.col("market").alias("_m_market"), F.col("account").alias("_m_account"))
    return rows.join(m, (rows["market"] == m["_m_market"]) & (rows[account_col] == m["_m_account"]), "left_semi")


def unmapped_only(rows: DataFrame, amap: DataFrame, process_types: Sequence[str],
                  account_col: str = "gl_account") -> DataFrame:
    """Rows whose account has no applicable mapping row (null accounts included)."""
    m = applicable_mapping(amap, process_types).select(
        F.col("market").alias("_m_market"), F.col("account").alias("_m_account"))
    return rows.join(m, (rows["market"] == m["_m_market"]) & (rows[account_col] == m["_m_account"]), "left_anti")


def join_all_mappings(rows: DataFrame, amap: DataFrame, process_types: Sequence[str],
                      account_col: str = "gl_account") -> DataFrame:
    """Left join to every applicable mapping row; repeated accounts multiply rows."""
    m = applicable_mapping(amap, process_types).select(
        F.col("market").alias("_m_market"), F.col("account").alias("_m_account"),
        F.col("seq").alias("map_seq"), F.col("process_type"), F.col("expense_type"))
    return (rows.join(m, (rows["market"] == m["_m_market"]) & (rows[account_col] == m["_m_account"]), "left")
            .drop("_m_market", "_m_account"))


def unmatched_flag(expense_type_col: str = "expense_type"):
    """True when a looked-up expense type is null or blank."""
    return is_blank(expense_type_col)
