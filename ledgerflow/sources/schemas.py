"""Declared schemas of the input tables.

Reading with a declared schema (never inference) keeps every job's plan
stable and lets Parquet prune columns: a job that touches two columns reads
two columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


JOURNAL_LINES = _schema(
    ("line_id", L), ("market", S), ("mtd_period", S), ("document_number", S),
    ("gl_account", S), ("posting_item", S), ("ledger", S), ("entity_bu", S),
    ("source_document_no", S), ("gltb_source", S), ("segment", S), ("posting_date", S),
    ("partner_entity", S), ("cost_center", S), ("transaction_currency", S),
    ("journal_text", S), ("operating_location", S), ("profit_center", S),
    ("amount_base", S), ("amount_transaction", S), ("debit_credit", S), ("imported", S),
    ("document_date", S), ("gl_tax_code", S), ("tax_country", S),
    ("reference_document", S), ("reporting_entity", S), ("base_currency", S),
    ("source", S), ("extracted_at", TS),
)

JOURNAL_TRAINING = _schema(
    ("row_id", L), ("market", S), ("gl_account", S), ("journal_text", S),
    ("tax_category", S), ("ledger", S), ("entity_bu", S), ("labelled_at", TS),
)

ACCOUNT_MAP = _schema(
    ("seq", L), ("account", S), ("process_type", S), ("market", S),
    ("expense_type", S), ("imported", S),
)

RUN_CONFIG = _schema(
    ("seq", L), ("market", S), ("process_type", S), ("parameter", S), ("value", S),
)

CORRECTION_REQUESTS = _schema(
    ("request_id", L), ("batch_id", L), ("record_index", I), ("kind", S),
    ("received_at", TS), ("body", S),
)

MAPPING_REQUESTS = _schema(
    ("request_id", L), ("batch_id", L), ("received_at", TS), ("account", S),
    ("process_type", S), ("market", S), ("expense_type", S), ("imported", S),
)

EXPENSE_LANDING = _schema(
    ("landing_id", L), ("file_name", S), ("line_no", L), ("load_batch", L),
    ("landed_at", TS), ("record", S),
)

EXPENSE_LOG = _schema(
    ("change_id", L), ("commit_version", L), ("committed_at", TS), ("op", S),
    ("expense_id", L), ("amount", MONEY), ("expense_type", S), ("gl_account", S),
    ("batch_id", L),
)

TABLES = {
    "journal_lines": JOURNAL_LINES,
    "journal_training": JOURNAL_TRAINING,
    "account_map": ACCOUNT_MAP,
    "run_config": RUN_CONFIG,
    "correction_requests": CORRECTION_REQUESTS,
    "mapping_requests": MAPPING_REQUESTS,
    "expense_landing": EXPENSE_LANDING,
    "expense_log": EXPENSE_LOG,
}

# Business key of a journal line; corrections and reviews use the same seven
# fields under their request spelling (same order).
LINE_KEY = ["mtd_period", "document_number", "gl_account", "posting_item",
            "ledger", "entity_bu", "source_document_no"]
REQUEST_KEY_FIELDS = ["MTDPeriod", "DocumentNumber", "GLAccount", "PostingItem",
                      "Ledger", "Entity/BU", "SourceDocumentNo"]

# Columns scoring never reads; dropped right after the scan.
UNUSED_LINE_COLUMNS = ["imported", "source", "base_currency", "debit_credit",
                       "document_date", "gl_tax_code", "tax_country",
                       "reference_document", "reporting_entity"]
