"""Account-mapping queries: filters, browsing, restriction and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.operators import mapping as M
from ledgerflow.operators.labelled import filter_labelled, with_expense_type
from ledgerflow.sources.tables import read_table


def mapping_filter(spark: SparkSession, base_dir: str, market: str = "NA1",
                   process_types: Sequence[str] = ("AP", "GL")) -> DataFrame:
    """Mapping rows of one market whose process type is in the run's list."""
    return M.filter_mapping(read_table(spark, base_dir, "account_map"), market, process_types)


def mapping_browse(spark: SparkSession, base_dir: str, market: str | None = "NA1",
                   process_type_list: str | None = " AP, EXP") -> DataFrame:
    """Mapping rows by optional market and optional comma list of process types."""
    return M.browse_mapping(read_table(spark, base_dir, "account_map"), market, process_type_list)


def account_semi_join(spark: SparkSession, base_dir: str,
                      process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Journal lines whose account is mapped for their market (each input row at most once)."""
    lines = read_table(spark, base_dir, "journal_lines").select(
        "line_id", "market", "mtd_period", "document_number", "gl_account", "journal_text", "amount_base")
    return M.mapped_only(lines, read_table(spark, base_dir, "account_map"), process_types)


def lookup_first_wins(spark: SparkSession, base_dir: str,
                      process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """One expense type per training line: the first matching mapping row."""
    training = read_table(spark, base_dir, "journal_training").select("row_id", "market", "gl_account")
    return with_expense_type(training, read_table(spark, base_dir, "account_map"), process_types).select(
        "row_id", "market", "gl_account", "expense_type", "map_seq")


def left_join_mapping(spark: SparkSession, base_dir: str,
                      process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Journal lines joined to every matching mapping row (fan-out on repeated accounts)."""
    lines = read_table(spark, base_dir, "journal_lines").select("line_id", "market", "gl_account")
    return M.join_all_mappings(lines, read_table(spark, base_dir, "account_map"), process_types).select(
        "line_id", "market", "gl_account", "map_seq", "process_type", "expense_type")


def unmatched_rows(spark: SparkSession, base_dir: str,
                   process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Labelled training rows (once per row_id) that get no expense type."""
    training = filter_labelled(read_table(spark, base_dir, "journal_training"))
    rows = with_expense_type(training, read_table(spark, base_dir, "account_map"), process_types)
    return rows.filter(M.unmatched_flag("expense_type"))


def unmatched_accounts(spark: SparkSession, base_dir: str,
                       process_types: Sequence[str] = DEFAULT_PROCESS_TYPES) -> DataFrame:
    """Per market, accounts of labelled training lines without an expense type."""
    return (unmatched_rows(spark, base_dir, process_types)
            .groupBy("market", "gl_account").agg(F.count("*").alias("n_rows")))
