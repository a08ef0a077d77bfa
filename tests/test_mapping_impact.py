"""Lines whose expense type changes with saved mapping requests."""

from __future__ import annotations

import datetime as dt

from helpers import make_df
from ledgerflow.plans.mapping_impact import mapping_change_impact
from ledgerflow.sources.schemas import TABLES


def save(i: int, account: str, process_type: str, expense_type: str | None) -> dict:
    return {"request_id": i, "batch_id": 1, "account": account, "process_type": process_type, "market": "M", "expense_type": expense_type,
            "received_at": dt.datetime(2025, 1, 1)}


def folder_of(spark, root, requests: list[dict]) -> str:
    """Accounts, lines and training rows made up for the test."""
    mapping = [("A", "AP", "Trip"), ("A", "GL", "Fuel"), ("B", "GL", "Trip"), ("C", "AP", " Trip"), ("D", "AP", None)]
    tables = {
        "account_map": [{"seq": i, "account": a, "process_type": p, "market": "M", "expense_type": e} for i, (a, p, e) in enumerate(mapping)],
        "mapping_requests": requests,
        "journal_training": [{"row_id": i, "market": "M", "gl_account": a, "journal_text": "taxi", "tax_category": c}
                             for i, (a, c) in enumerate([("A", "Deductible"), ("B", "Deductible")])],
        "journal_lines": [{"line_id": i, "market": m, "gl_account": a, "journal_text": "taxi"}
                          for i, (m, a) in enumerate([("M", "A"), ("M", "B"), ("M", "C"), ("M", "D"), ("M", "E"), ("M", None), ("N", "A"), ("M", "A")])]}
    for name, rows in tables.items():
        make_df(spark, TABLES[name], rows).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def found(spark, base: str) -> list[tuple]:
    return sorted((r.line_id, r.old_expense_type, r.new_expense_type, r.old_prediction, r.new_prediction) for r in mapping_change_impact(spark, base).collect())


def test_saved_rows_keep_the_place_of_those_they_replace(spark, tmp_path):
    base = folder_of(spark, tmp_path, [
        save(1, "A", "GL", "Gifts"),    # replaces the second row of A, so the first still wins
        save(2, "B", "AP", "Gifts"),    # a new row comes after the old one of B
        save(3, "C", "AP", "Trip"),     # differs by a space
        save(4, "E", "GL", "Fuel"), save(5, "E", "AP", "Trip"),    # two new rows: the first request wins
        save(6, "D", "AP", " ")])       # not valid
    assert found(spark, base) == [(2, " Trip", "Trip", None, "Deductible"), (4, "", "Fuel", None, None)]


def test_replacing_the_winning_row(spark, tmp_path):
    assert found(spark, folder_of(spark, tmp_path, [save(9, "A", "AP", "Unknown")])) == [
        (0, "Trip", "Unknown", "Deductible", None), (7, "Trip", "Unknown", "Deductible", None)]


def test_without_valid_requests_nothing_changes(spark, tmp_path):
    assert found(spark, folder_of(spark, tmp_path, [save(1, "A", "AP", None)])) == []
