"""Finance-rule queries over journal lines: net-off, threshold, unit split, overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.operators import netoff as N
from ledgerflow.operators import rules as R
from ledgerflow.sources.tables import lines_once, read_table


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "journal_lines"), read_table(spark, base_dir, "run_config")


def netoff_group(spark: SparkSession, base_dir: str,
                 process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """'Yes' for lines whose whole configured group sums to zero."""
    lines, cfg = _inputs(spark, base_dir)
    return N.netoff_group_flags(lines, cfg, process_types).select("line_id", "market", "netoff_group")


def netoff_pairs(spark: SparkSession, base_dir: str,
                 process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Final net-off flag: zero-sum groups, then offsetting pairs."""
    lines, cfg = _inputs(spark, base_dir)
    return N.netoff_flags(lines, cfg, process_types).select("line_id", "market", "netoff")


def threshold_flag(spark: SparkSession, base_dir: str,
                   process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """'Yes' for lines whose configured group total stays strictly below the market's limit."""
    lines, cfg = _inputs(spark, base_dir)
    return N.threshold_flags(N.with_settings(lines, cfg, process_types)).select("line_id", "market", "threshold")


def oper_unit_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group or Country by the operating-unit code of each line."""
    lines = lines_once(read_table(spark, base_dir, "journal_lines"), ["line_id", "operating_location"])
    return lines.select("line_id", R.oper_unit_split("operating_location").alias("split"))


def overwrite_rules(spark: SparkSession, base_dir: str,
                    process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """First applying overwrite rule per line, the class it imposes, and rule-4 readiness."""
    lines, cfg = _inputs(spark, base_dir)
    rows = N.threshold_flags(N.with_settings(lines, cfg, process_types))
    rule = R.rule_number()
    return rows.select("line_id", "market", rule.alias("rule"),
                       R.rule_prediction(rule).alias("prediction"),
                       R.rule4_ready(F.col("threshold")).alias("rule4_ready"))


def netoff_summary(spark: SparkSession, base_dir: str,
                   process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Per market and period: netted versus open lines and amounts."""
    lines, cfg = _inputs(spark, base_dir)
    return N.summarize_netoff(N.netoff_flags(lines, cfg, process_types))


def heavy_groups(spark: SparkSession, base_dir: str, k: int = 10,
                 process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Each market's k largest net-off groups by line count."""
    lines, cfg = _inputs(spark, base_dir)
    return N.heavy_groups(N.with_settings(lines, cfg, process_types), k)
