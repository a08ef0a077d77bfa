"""The tax position and what changed it since a filing."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from helpers import data_dir
from ledgerflow.plans.corrections import accepted
from ledgerflow.plans.scored_output import scored_output_upsert
from ledgerflow.plans.scoring import scored_lines
from ledgerflow.plans.tax_position import FILED_AT, class_totals, position_changes
from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS
from ledgerflow.runtime import cut_lineage
from ledgerflow.sources.schemas import LINE_KEY
from ledgerflow.sources.tables import read_table

NAMES = ["filed_amount", "new_amount", "moved_amount", "restated_amount", "current_amount"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_cover_each_stored_row_once(spark, folder):
    stored = cut_lineage(scored_output_upsert(spark, data_dir(folder)))
    expected = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0), 0])
    for r in stored.collect():
        total = expected[r.market, r.mtd_period, r.prediction]
        for i, value in enumerate([1, r.correction_batch is not None, r.amount or 0, (r.amount or 0) if r.netoff == "No" else 0, r.amount is None]):
            total[i] += value
    found = class_totals(stored).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected
    assert sum(r.n_lines for r in found) == stored.count()


def amounts(rows) -> dict:
    return {(r.market, r.mtd_period, r.prediction): tuple(r[n] for n in NAMES) for r in rows}


def test_new_moved_and_restated_amounts(spark):
    """Extractions and corrections made up for the test; the filing was on day 10."""
    def day(d):
        return dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc)

    def line(i, document, amount, prediction, extracted):
        return (*("x" if k != "document_number" else document for k in LINE_KEY), i, "M", None if amount is None else Decimal(amount), prediction, day(extracted))
    keys = ", ".join(f"{k} string" for k in LINE_KEY)
    scored = spark.createDataFrame([
        line(1, "same", 10, "A", 1), line(2, "new", 7, "A", 10), line(3, "restated", 5, "A", 1), line(4, "restated", 8, "A", 12),
        line(5, "corrected", 100, "A", 1), line(6, "both", 20, "A", 1), line(7, "both", 21, "B", 11), line(8, "corrected before", 3, "A", 1),
        line(9, "no amount", None, "C", 1)], f"{keys}, line_id long, market string, amount decimal(18,2), prediction string, extracted_at timestamp")

    def correction(i, document, prediction, received):
        return (*("x" if k != "document_number" else document for k in LINE_KEY), prediction, day(received), i, 0)
    corrections = spark.createDataFrame([
        correction(1, "corrected", None, 11), correction(2, "corrected before", "B", 2), correction(3, "unknown", "B", 2)],
        f"{keys}, prediction string, received_at timestamp, batch_id long, record_index int")
    found = amounts(position_changes(scored, corrections, day(10)).collect())
    assert found == {("M", "x", "A"): (135, 7, -120, 3, 25), ("M", "x", "B"): (3, 0, 20, 1, 24), ("M", "x", None): (0, 0, 100, 0, 100),
                     ("M", "x", "C"): (0, 0, 0, 0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_match_a_plain_computation(spark, folder):
    base = data_dir(folder)
    scored = cut_lineage(scored_lines(spark, base, DEFAULT_PROCESS_TYPES, DEFAULT_SEASONAL_WORDS).select(
        *LINE_KEY, "line_id", "market", "amount", "prediction", "extracted_at"))
    corrections = accepted(read_table(spark, base, "correction_requests"), "prediction")
    at = FILED_AT.replace(tzinfo=None)

    def latest(rows, order, time, until=None):
        out = {}
        for r in sorted((r for r in rows if until is None or r[time] < until), key=order):
            out[tuple(r[k] for k in LINE_KEY)] = r
        return out

    def totals(until):
        lines = latest(scored.collect(), lambda r: (r.extracted_at, r.line_id), "extracted_at", until)
        decided = latest(corrections.collect(), lambda r: (r.received_at, r.batch_id, r.record_index), "received_at", until)
        return {k: ((r.market, r.mtd_period, decided.get(k, r).prediction), r.amount or Decimal(0)) for k, r in lines.items()}
    current, filed = totals(None), totals(at)
    expected = {name: Counter() for name in NAMES}
    for k, (group, amount) in current.items():
        expected["current_amount"][group] += amount
        if k in filed:
            then, old = filed[k]
            expected["filed_amount"][then] += old
            expected["moved_amount"][then] -= old
            expected["moved_amount"][group] += old
            expected["restated_amount"][group] += amount - old
        else:
            expected["new_amount"][group] += amount
    groups = {g for v in (current, filed) for g, _ in v.values()}
    found = amounts(position_changes(scored, corrections, FILED_AT).collect())
    assert found == {g: tuple(expected[n][g] for n in NAMES) for g in groups}
    assert sum(v[2] for v in found.values()) == 0 and all(sum(v[:4]) == v[4] for v in found.values())


def test_lines_are_grouped_by_short_keys(spark):
    """The seven columns of a line key are long; a digest of them is dealt out instead."""
    keys = ", ".join(f"{k} string" for k in LINE_KEY)
    scored = spark.createDataFrame([], f"{keys}, line_id long, market string, amount decimal(18,2), prediction string, extracted_at timestamp")
    corrections = spark.createDataFrame([], f"{keys}, prediction string, received_at timestamp, batch_id long, record_index int")
    plan = position_changes(scored, corrections, FILED_AT)._jdf.queryExecution().sparkPlan().toString()
    assert "line_key" in plan and "keys=[mtd_period" not in plan
