"""Streaming jobs run to completion over a data folder (``availableNow``).

Each call works in a new folder under the shared checkpoint root, streams
the table through the job and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.corrections import CORRECTION_COLUMNS
from ledgerflow.runtime import new_work_dir
from ledgerflow.sources.snapshots import SnapshotTable
from ledgerflow.sources.tables import table_path
from ledgerflow.streaming import jobs as J


def _result(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    df = SnapshotTable(spark, root).read()
    return df if df is not None else spark.createDataFrame([], empty_schema)


def lines_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-lines table after streaming every journal line."""
    work = new_work_dir(spark, "lines-stream-dedup")
    J.run_lines_dedup(spark, table_path(base_dir, "journal_lines"), f"{work}/table", f"{work}/checkpoint")
    schema = ("line_id bigint, market string, mtd_period string, document_number string, gl_account string, "
              "posting_item string, ledger string, entity_bu string, source_document_no string, "
              "journal_text string, amount_base string, extracted_at timestamp")
    df = J.current_lines_table(spark, f"{work}/table").read()
    return (df if df is not None else spark.createDataFrame([], schema)).select(*J.CURRENT_LINE_COLUMNS)


def stream_period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per market and period after streaming every journal line."""
    work = new_work_dir(spark, "stream-period-totals")
    J.run_period_totals(spark, table_path(base_dir, "journal_lines"), f"{work}/table", f"{work}/checkpoint")
    schema = "market string, mtd_period string, n_lines bigint, total_amount decimal(28,2), n_null_amount bigint"
    return _result(spark, f"{work}/table", schema)


def corrections_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored-output corrections after streaming every correction request."""
    work = new_work_dir(spark, "corrections-stream")
    J.run_corrections_stream(spark, table_path(base_dir, "correction_requests"), work, f"{work}/checkpoint")
    schema = ("mtd_period string, document_number string, gl_account string, posting_item string, ledger string, "
              "entity_bu string, source_document_no string, prediction string, confidence double, batch_id bigint, "
              "received_at timestamp")
    return _result(spark, f"{work}/target", schema).select(*CORRECTION_COLUMNS)


def score_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored lines (one per business key) after training once and streaming every journal line."""
    from ledgerflow.plans.training import run_training
    work = new_work_dir(spark, "score-stream")
    run_training(spark, base_dir, f"{work}/models")
    J.run_score_stream(spark, table_path(base_dir, "journal_lines"), base_dir, f"{work}/models",
                       f"{work}/table", f"{work}/checkpoint")
    df = J.scored_lines_table(spark, f"{work}/table").read()
    if df is None:
        return spark.createDataFrame([], _SCORED_SCHEMA)
    return df.select(*J.SCORED_STREAM_COLUMNS)


_SCORED_SCHEMA = ("mtd_period string, document_number string, gl_account string, posting_item string, "
                  "ledger string, entity_bu string, source_document_no string, line_id bigint, market string, "
                  "extracted_at timestamp, expense_type string, key string, processed_text string, "
                  "prediction string, confidence double, class_probabilities string, "
                  "influence_parameter string, oper_unit_split string, rule int")
