"""Landed CSV expense records: split, type-check, accept or quarantine.

A record is one CSV line ``expense_id,amount,expense_type,gl_account,
entity_bu,posted_on,note``.  Fields may be in double quotes (a doubled quote inside means one quote).
They are checked in order: field count, expense_id (64-bit integer), amount
(plain decimal, at most two fraction digits), posted_on (a real calendar
date, YYYY-MM-DD).  Empty fields are nulls.  Everything runs as native
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "expense_id,amount,expense_type,gl_account,entity_bu,posted_on,note"
FIELDS = HEADER.split(",")

_QUOTED_COMMA = "\x00"
AMOUNT_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, 2, F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_record(record: str | Column = "record") -> Column:
    """Array of the record's CSV fields, quotes removed.

    Every second part between quotes lies inside a quoted field (a doubled
    quote ends one part and starts the next), so its commas don't separate.
    """
    r = F.col(record) if isinstance(record, str) else record
    parts = F.transform(F.split(r, '"'), lambda x, i: F.when(i % 2 == 1, F.replace(x, F.lit(","), F.lit(_QUOTED_COMMA))).otherwise(x))
    fields = F.split(F.array_join(parts, '"'), ",")
    return F.transform(fields, lambda f: _unquote(F.replace(f, F.lit(_QUOTED_COMMA), F.lit(","))))


def _empty(c: Column) -> Column:
    return c == ""


def parse_landing(landing: DataFrame) -> DataFrame:
    """Add typed fields, ``is_header`` and ``reason`` (null when accepted) to landed records."""
    f = split_record("record")
    out = landing.withColumn("is_header", F.col("record") == HEADER).withColumn("_f", f)
    n_ok = F.size("_f") == len(FIELDS)
    raw = {name: F.when(n_ok, F.col("_f")[i]) for i, name in enumerate(FIELDS)}
    id_txt = F.trim(raw["expense_id"])
    id_val = F.when(id_txt.rlike(r"^[+-]?[0-9]+\z"), id_txt.try_cast("bigint"))
    amt_txt = F.trim(raw["amount"])
    amt_val = F.when(amt_txt.rlike(AMOUNT_TEXT), amt_txt.try_cast("decimal(18,2)"))
    date_val = F.when(raw["posted_on"].rlike(DATE_TEXT), F.try_to_date(raw["posted_on"], "yyyy-MM-dd"))
    reason = (F.when(~n_ok, F.lit("field_count"))
              .when(~_empty(raw["expense_id"]) & id_val.isNull(), F.lit("expense_id"))
              .when(~_empty(raw["amount"]) & amt_val.isNull(), F.lit("amount"))
              .when(~_empty(raw["posted_on"]) & date_val.isNull(), F.lit("posted_on")))
    return (out
            .withColumn("reason", F.when(~F.col("is_header"), reason))
            .withColumn("expense_id", F.when(~_empty(raw["expense_id"]), id_val))
            .withColumn("amount", F.when(~_empty(raw["amount"]), amt_val))
            .withColumn("expense_type", raw["expense_type"])
            .withColumn("gl_account", raw["gl_account"])
            .withColumn("entity_bu", raw["entity_bu"])
            .withColumn("posted_on", F.when(~_empty(raw["posted_on"]), date_val))
            .withColumn("note", F.when(~_empty(raw["note"]), raw["note"]))
            .drop("_f"))


BRONZE_COLUMNS = ["landing_id", "file_name", "line_no", "load_batch", "expense_id", "amount", "expense_type",
                  "gl_account", "entity_bu", "posted_on", "note"]


def bronze(landing: DataFrame) -> DataFrame:
    """Accepted records (headers skipped), typed; re-delivered files included."""
    p = parse_landing(landing)
    return p.filter(~F.col("is_header") & F.col("reason").isNull()).select(*BRONZE_COLUMNS, "landed_at")


def quarantine(landing: DataFrame) -> DataFrame:
    """Rejected records with the first failing check."""
    p = parse_landing(landing)
    return p.filter(~F.col("is_header") & F.col("reason").isNotNull()).select(
        "landing_id", "file_name", "line_no", "reason", "record")
