"""Merging landed expense files into the versioned expense table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import make_df
from ledgerflow.operators import versioned as V
from ledgerflow.plans import expenses
from ledgerflow.sources.schemas import TABLES

HEADER = "expense_id,amount,expense_type,gl_account,entity_bu,posted_on,note"


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def folder_of(spark, root, landed, changes) -> str:
    """Tables made up for the test: CSV records with the day they landed, and (version, day, op, id, amount) changes."""
    make_df(spark, TABLES["expense_landing"], [
        {"landing_id": i, "file_name": "f", "line_no": i, "load_batch": 70 + day, "landed_at": at(day), "record": record}
        for i, (day, record) in enumerate([(1, HEADER), *landed])]).write.parquet(f"{root}/expense_landing.parquet")
    make_df(spark, TABLES["expense_log"], [
        {"change_id": i, "commit_version": v, "committed_at": at(day), "op": op, "expense_id": e,
         "amount": None if amount is None else Decimal(amount), "expense_type": "Fuel", "gl_account": "G", "batch_id": 1}
        for i, (v, day, op, e, amount) in enumerate(changes)]).write.parquet(f"{root}/expense_log.parquet")
    return str(root)


def test_only_newer_rows_merge_and_a_repeat_changes_nothing(spark, tmp_path):
    base = folder_of(spark, tmp_path / "in", [
        (5, "1,10.00, Fuel ,G,B,2026-01-01,"),     # older than the last change
        (9, "2,20.00,Fuel,G,B,2026-01-01,"),       # newer, other amount
        (9, "3,30.00,Fuel,G,B,2026-01-01,"),       # newer, same values
        (5, "4,40.00,Fuel,G,B,2026-01-01,"),       # deleted after it landed
        (9, "5,50.00,Fuel,G,B,2026-01-01,"),       # deleted before it landed
        (9, "6,,Fuel,G,B,2026-01-01,"),            # new, without amount
        (9, "7,abc,Fuel,G,B,2026-01-01,")],        # breaks the schema
        [(1, 7, "insert", 1, "11"), (1, 7, "UPDATE", 2, "21"), (2, 7, "insert", 3, "30"), (2, 6, "insert", 4, "40"), (3, 7, "delete", 4, None),
         (3, 7, "delete", 5, None), (3, 7, "insert", 8, "80"), (4, 8, "ignored", 8, None)])
    merged = {r.expense_id: (r.change, r.version, r.amount) for r in expenses.merge_landed_expenses(spark, base).collect()}
    assert merged == {1: ("none", 1, Decimal(11)), 2: ("update", 5, Decimal(20)), 3: ("none", 2, Decimal(30)), 5: ("insert", 5, Decimal(50)),
                      6: ("insert", 5, None), 8: ("none", 3, Decimal(80))}

    log_root = str(tmp_path / "log")
    assert expenses.run_landed_merge(spark, base, log_root, str(tmp_path / "q1")) == 5
    assert expenses.run_landed_merge(spark, base, log_root, str(tmp_path / "q2")) == 5
    log = expenses.stored_log(spark, base, log_root)
    assert sorted((r.expense_id, r.op, r.batch_id) for r in log.where("commit_version = 5").collect()) == [
        (2, "update", 79), (5, "insert", 79), (6, "insert", 79)]
    assert {r.expense_id: r.amount for r in V.as_of(log).collect()} == {i: x[2] for i, x in merged.items()}
    assert {r.expense_id for r in V.as_of(log, 4).collect()} == {1, 2, 3, 8}
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "q1")).collect()] == ["amount"]


def test_empty_tables_merge(spark, tmp_path):
    base = folder_of(spark, tmp_path / "in", [], [])
    assert expenses.merge_landed_expenses(spark, base).count() == 0
    assert expenses.run_landed_merge(spark, base, str(tmp_path / "log"), str(tmp_path / "q")) == 0
