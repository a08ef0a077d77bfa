"""The tax position: amounts per market, period and tax category, and what changed it since a filing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS
from ledgerflow.operators.merge import short_key
from ledgerflow.plans.corrections import ORDER, accepted
from ledgerflow.plans.scored_output import scored_output_upsert
from ledgerflow.plans.scoring import scored_lines
from ledgerflow.sources.schemas import LINE_KEY
from ledgerflow.sources.tables import read_table

CATEGORY = ["market", "mtd_period", "prediction"]
FILED_AT = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def class_totals(scored: DataFrame) -> DataFrame:
    """Lines, corrected lines and amounts of each category of the stored scored table.

    ``open_amount`` leaves out lines that net off.  Null is a category, market and period of its own.
    """
    return scored.groupBy(*CATEGORY).agg(
        F.count("*").alias("n_lines"), F.count("correction_batch").alias("n_corrected"), _total(F.col("amount")).alias("total_amount"),
        _total(F.when(F.col("netoff") == "No", F.col("amount"))).alias("open_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("n_null_amount"))


def tax_class_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tax position of the corrected scored lines."""
    return class_totals(scored_output_upsert(spark, base_dir))


def position_changes(scored: DataFrame, corrections: DataFrame, filed_at: dt.datetime) -> DataFrame:
    """Filed and current amount of each category, and the new, moved and restated amounts between them.

    ``scored`` holds all extractions of the lines, ``corrections`` all
    accepted prediction overwrites.  Of both, the latest of each line key
    counts: the latest of all for the current position, the latest before ``filed_at``
    for the filed one.  So filed + new + moved + restated = current.
    """
    def latest(rows: DataFrame, values: Sequence[str], time: str, order: Sequence[str], now: str, then: str) -> DataFrame:
        row, place = F.struct(*values), F.struct(*order)
        return rows.groupBy(short_key(LINE_KEY).alias("line_key")).agg(
            F.max_by(row, place).alias(now), F.max_by(row, F.when(F.col(time) < F.lit(filed_at), place)).alias(then))
    lines = latest(scored, ["market", "mtd_period", "amount", "prediction"], "extracted_at", ["extracted_at", "line_id"], "current", "filed")
    decided = latest(corrections, ["prediction"], "received_at", ORDER, "decided", "decided_then")
    rows = lines.join(decided, "line_key", "left")

    # A correction to null also replaces the model's prediction.
    def category(version: str, correction: str) -> list[Column]:
        prediction = F.when(F.col(correction).isNotNull(), F.col(f"{correction}.prediction")).otherwise(F.col(f"{version}.prediction"))
        return [F.col(f"{version}.market").alias("market"), F.col("current.mtd_period"), prediction.alias("prediction")]
    zero = F.lit(0).cast("decimal(20,2)")
    was_filed = F.col("filed").isNotNull()
    now, then = (F.coalesce(F.col(f"{v}.amount"), F.lit(0)).cast("decimal(20,2)") for v in ("current", "filed"))

    def entry(where: list[Column], **amounts: Column) -> Column:
        return F.struct(*where, *(amounts.get(n, zero).cast("decimal(20,2)").alias(n) for n in ("filed", "new", "moved", "restated", "current")))
    # Each key enters its current category and leaves its filed one; where both are the same, the moves cancel out.
    enters = entry(category("current", "decided"), new=F.when(was_filed, zero).otherwise(now), moved=then,
                   restated=F.when(was_filed, now - then).otherwise(zero), current=now)
    leaves = entry(category("filed", "decided_then"), filed=then, moved=-then)
    entries = rows.select(F.explode(F.when(was_filed, F.array(enters, leaves)).otherwise(F.array(enters))).alias("e")).select("e.*")
    return entries.groupBy(*CATEGORY).agg(*(_total(F.col(n)).alias(f"{n}_amount") for n in ("filed", "new", "moved", "restated", "current")))


def tax_position_bridge(spark: SparkSession, base_dir: str, filed_at: dt.datetime = FILED_AT,
                        process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                        seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """How the tax position changed since ``filed_at``: new lines, moves between categories, restated amounts."""
    corrections = accepted(read_table(spark, base_dir, "correction_requests"), "prediction")
    return position_changes(scored_lines(spark, base_dir, process_types, seasonal, models), corrections, filed_at)
