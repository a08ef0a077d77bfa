"""Configuration queries: selection, browsing, last-wins resolution, overlay, checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.operators import config as C
from ledgerflow.sources.tables import read_table


def config_last_wins(spark: SparkSession, base_dir: str,
                     process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Each market's parameters resolved to one value: the latest applying row."""
    return C.resolve(read_table(spark, base_dir, "run_config"), process_types).select(
        "market", "parameter", "value", "seq")


def config_overlay(spark: SparkSession, base_dir: str,
                   process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                   overrides: Mapping[str, str] = C.DEFAULT_OVERRIDES) -> DataFrame:
    """Resolved configuration with run-time overrides winning."""
    return C.overlay(read_table(spark, base_dir, "run_config"), process_types, overrides)


def config_filter_global(spark: SparkSession, base_dir: str, market: str = "EU2",
                         process_types: Sequence[str] = ("AP", "EXP")) -> DataFrame:
    """One market's rows that apply to the run's process types, global rows included."""
    return C.filter_for_market(read_table(spark, base_dir, "run_config"), market, process_types)


def config_browse(spark: SparkSession, base_dir: str, market: str | None = "AP3",
                  process_type: str | None = None) -> DataFrame:
    """Configuration rows by optional market and optional process type."""
    return C.browse(read_table(spark, base_dir, "run_config"), market, process_type)


def config_validate(spark: SparkSession, base_dir: str,
                    process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Status of every required parameter of every configured market."""
    return C.validate(read_table(spark, base_dir, "run_config"), process_types)
