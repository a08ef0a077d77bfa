"""Auditors' searches for journal lines by account, posting date or document number.

The lines are stored once, in a layout that serves all three: folders by
posting month and by a hash of the account, and within their files Bloom
filters on the document number, which exclude row groups without it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.runtime import new_work_dir
from ledgerflow.sources.tables import lines_once, read_table

STORED = ["line_id", "market", "mtd_period", "document_number", "gl_account", "posted_on", "journal_text", "amount_base", "extracted_at"]
# The layout of a stored table; changing it needs a new table.
ACCOUNT_PARTS = 8
MONTH = "posted_month"
ACCOUNT_PART = "account_part"


@dataclass(frozen=True)
class Search:
    """Lines that meet all conditions given; both dates are included."""

    name: str
    account: str | None = None
    posted_from: dt.date | None = None
    posted_to: dt.date | None = None
    document: str | None = None


DEFAULT_SEARCHES = (Search("clearing", account="0000219900", posted_from=dt.date(2025, 6, 1), posted_to=dt.date(2025, 6, 30)),
                    Search("document", document="1900000007"))


def posting_day(text: str) -> Column:
    """Calendar date of ``20250630`` or ``30.06.2025``; null for anything else."""
    c = F.col(text)
    return (F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))
            .when(c.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"), F.try_to_date(c, "dd.MM.yyyy")))


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _account_part(account: Column) -> Column:
    return F.pmod(F.xxhash64(account), F.lit(ACCOUNT_PARTS)).cast("int")


def store_lines(lines: DataFrame, root: str, files: int = 4) -> str:
    """Write the distinct lines under ``root``, a new folder, in the layout for searches.

    The lines of a folder are dealt by document number to up to ``files``
    tasks, so a busy account doesn't end in one task, and a document in one
    file of each folder.  Choose ``files`` so that a file holds some hundred megabytes.
    """
    rows = lines_once(lines.select(*(posting_day("posting_date").alias(c) if c == "posted_on" else F.col(c) for c in STORED)))
    rows = rows.withColumns({MONTH: _month(F.col("posted_on")), ACCOUNT_PART: _account_part(F.col("gl_account"))})
    (rows.repartition(MONTH, ACCOUNT_PART, F.pmod(F.xxhash64("document_number"), F.lit(files)))
     .sortWithinPartitions(MONTH, ACCOUNT_PART, "gl_account", "posted_on")
     .write.mode("errorifexists").option("parquet.bloom.filter.enabled#document_number", "true")
     .partitionBy(MONTH, ACCOUNT_PART).parquet(root))
    return root


def find(stored: DataFrame, search: Search) -> DataFrame:
    """The stored lines that meet ``search``, read from the folders and row groups that can hold them."""
    tests = []
    if search.account is not None:
        tests += [F.col(ACCOUNT_PART) == _account_part(F.lit(search.account)), F.col("gl_account") == search.account]
    if search.posted_from is not None:
        tests += [F.col(MONTH) >= _month(F.lit(search.posted_from)), F.col("posted_on") >= F.lit(search.posted_from)]
    if search.posted_to is not None:
        tests += [F.col(MONTH) <= _month(F.lit(search.posted_to)), F.col("posted_on") <= F.lit(search.posted_to)]
    if search.document is not None:
        tests.append(F.col("document_number") == search.document)
    return reduce(DataFrame.where, tests, stored).select(F.lit(search.name).alias("search"), *STORED)


def audit_search(spark: SparkSession, base_dir: str, searches: Sequence[Search] = DEFAULT_SEARCHES, stored_lines: str | None = None) -> DataFrame:
    """Answer each search on its own, so what one reads and returns doesn't depend on the others.

    ``stored_lines`` names a folder written by ``store_lines``; without it
    the journal lines are stored first.
    """
    if not searches or len({s.name for s in searches}) < len(searches):
        raise ValueError("give at least one search, and each a name of its own")
    root = stored_lines or store_lines(read_table(spark, base_dir, "journal_lines"), new_work_dir(spark, "searchable-lines"))
    # Folder names are read as texts and numbers of the declared types, whatever months there are.
    stored = spark.read.schema(
        "line_id long, market string, mtd_period string, document_number string, gl_account string, posted_on date, journal_text string, "
        f"amount_base string, extracted_at timestamp, {MONTH} string, {ACCOUNT_PART} int").parquet(root)
    return reduce(DataFrame.unionAll, (find(stored, s) for s in searches))
