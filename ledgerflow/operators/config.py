"""Scoring configuration: selection, last-wins resolution, overrides, checks.

``run_config`` holds (market, process_type, parameter, value, seq) rows; a
null process type applies to every process type of the market and a later
row (larger seq) corrects an earlier one.  The resolved configuration has one
value per (market, parameter).  It is tiny (markets x parameters) and is
turned into one settings row per market that the line-level jobs join to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import DECIMAL_TEXT, comma_list, strip_ws

# Parameters a scoring run reads, in the order they are checked.
REQUIRED_PARAMETERS = [
    "OW_RL_FM_PROFIT_CENTRE", "OW_RL_FM_OPER_UNIT", "OW_RL_FM_SEGMENT",
    "OW_RL_FM_TEXT_CHATFIELD_COL", "OW_OUTPUT_FM_TEXT_CHATFIELD_COL",
    "OW_RL_FM_TEXT_CHATFIELD_COL_CND_TH_AMT", "OW_OUTPUT_FM_TEXT_CHATFIELD_COL_CND_TH_AMT",
    "THRESHOLD_GROUPBY", "THRESHOLD_SUMBY", "THRESHOLD_AMOUNT", "NET_OFF_GROUPBY", "AMOUNT_COL",
]
COLUMN_LIST_PARAMETERS = ["THRESHOLD_GROUPBY", "THRESHOLD_SUMBY", "NET_OFF_GROUPBY", "AMOUNT_COL"]
KEYWORD_PARAMETERS = ["OW_RL_FM_TEXT_CHATFIELD_COL", "OW_RL_FM_TEXT_CHATFIELD_COL_CND_TH_AMT"]

# Column names as configured -> journal_lines columns.
CONFIG_COLUMN_NAMES = {
    "GLAccount": "gl_account",
    "OperatingLocation": "operating_location",
    "ProfitCenter": "profit_center",
    "TEXT(S4Journal)": "journal_text",
    "Amount(Base)": "amount_base",
}
DEFAULT_THRESHOLD_AMOUNT = 50000

# Run-time overrides applied to every market unless the caller passes others.
DEFAULT_OVERRIDES = {"THRESHOLD_AMOUNT": "40000", "OW_RL_FM_SEGMENT": "4093"}


def applying_rows(cfg: DataFrame, process_types: Sequence[str]) -> DataFrame:
    """Rows whose process type is in the run's list, or null (global rows)."""
    return cfg.filter(F.col("process_type").isin(list(process_types)) | F.col("process_type").isNull())


def filter_for_market(cfg: DataFrame, market: str, process_types: Sequence[str]) -> DataFrame:
    return applying_rows(cfg, process_types).filter(F.col("market") == market)


def browse(cfg: DataFrame, market: str | None = None, process_type: str | None = None) -> DataFrame:
    """Optional equality filters; a null process type only passes without a filter."""
    out = cfg
    if market is not None:
        out = out.filter(F.col("market") == market)
    if process_type is not None:
        out = out.filter(F.col("process_type") == process_type)
    return out


def resolve(cfg: DataFrame, process_types: Sequence[str]) -> DataFrame:
    """(market, parameter, value, seq): value of the applying row with the largest seq."""
    return (applying_rows(cfg, process_types)
            .groupBy("market", "parameter")
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")))


def overlay(cfg: DataFrame, process_types: Sequence[str],
            overrides: Mapping[str, str] = DEFAULT_OVERRIDES) -> DataFrame:
    """Resolved parameters not overridden (source 'config') plus every override."""
    resolved = resolve(cfg, process_types)
    names = list(overrides)
    kept = (resolved.filter(~F.col("parameter").isin(names)) if names else resolved)
    kept = kept.select("market", "parameter", "value", F.lit("config").alias("source"))
    if not names:
        return kept
    pairs = F.array(*[F.struct(F.lit(k).alias("parameter"), F.lit(v).alias("value"))
                      for k, v in overrides.items()])
    added = (cfg.select("market").distinct()
             .select("market", F.explode(pairs).alias("o"))
             .select("market", "o.parameter", "o.value", F.lit("override").alias("source")))
    return kept.unionByName(added)


def validate(cfg: DataFrame, process_types: Sequence[str]) -> DataFrame:
    """One status per (market, required parameter): ok, missing, invalid or empty."""
    resolved = resolve(cfg, process_types).select(
        F.col("market").alias("_r_market"), F.col("parameter").alias("_r_parameter"), "value")
    grid = (cfg.select("market").distinct()
            .select("market", F.explode(F.array(*[F.lit(p) for p in REQUIRED_PARAMETERS])).alias("parameter")))
    j = grid.join(resolved, (grid["market"] == resolved["_r_market"]) & (grid["parameter"] == resolved["_r_parameter"]), "left")
    value = F.col("value")
    names = comma_list(value)
    known = F.array(*[F.lit(n) for n in CONFIG_COLUMN_NAMES])
    bad_names = F.exists(F.transform(F.split(value, ","), lambda x: strip_ws(x)),
                         lambda x: ~F.array_contains(known, x))
    status = (F.when(value.isNull(), "missing")
              .when((F.col("parameter") == "THRESHOLD_AMOUNT") & ~strip_ws(value).rlike(DECIMAL_TEXT), "invalid")
              .when(F.col("parameter").isin(COLUMN_LIST_PARAMETERS) & bad_names, "invalid")
              .when(F.col("parameter").isin(KEYWORD_PARAMETERS) & (F.size(names) == 0), "empty")
              .otherwise("ok"))
    return j.select("market", "parameter", status.alias("status"))


def market_settings(cfg: DataFrame, process_types: Sequence[str]) -> DataFrame:
    """One row per market with every parameter a column (null when unresolved).

    Bounded by the number of markets of the configuration table, which makes
    it safe to broadcast to line-level joins.
    """
    return _by_market(resolve(cfg, process_types))


def overlaid_settings(cfg: DataFrame, process_types: Sequence[str], overrides: Mapping[str, str]) -> DataFrame:
    """``market_settings`` with every market's values replaced by ``overrides``."""
    return _by_market(overlay(cfg, process_types, overrides))


def _by_market(resolved: DataFrame) -> DataFrame:
    aggs = [F.max(F.when(F.col("parameter") == p, F.col("value"))).alias(p) for p in REQUIRED_PARAMETERS]
    return resolved.groupBy(F.col("market").alias("_cfg_market")).agg(*aggs)
