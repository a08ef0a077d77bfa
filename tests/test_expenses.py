"""Landing parser, refinement with provenance, versioned expense table."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import data_dir, make_df
from ledgerflow.operators import versioned as V
from ledgerflow.plans import expenses
from ledgerflow.sources import landing as LD
from ledgerflow.sources.schemas import EXPENSE_LANDING, EXPENSE_LOG
from ledgerflow.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1)


def landing(spark, records):
    return make_df(spark, EXPENSE_LANDING, [
        {"landing_id": i, "file_name": "f.csv", "line_no": i, "load_batch": 1, "landed_at": T0, "record": r}
        for i, r in enumerate(records, start=1)])


def test_record_checks(spark):
    # Made-up CSV records for the test; most are deliberately malformed.
    recs = [LD.HEADER,
            "ABC,1.00,Fuel,0000100000,1000,2025-01-02,",
            "12.7,1.00,Fuel,0000100000,1000,2025-01-02,",
            "12 ,1.00,Fuel,0000100000,1000,2025-01-02,",
            ",1.00,Fuel,0000100000,1000,2025-01-02,x",
            "5,12,50,Fuel,0000100000,1000,2025-01-02,",
            "6,EUR 10.00,Fuel,0000100000,1000,2025-01-02,",
            "7,1.005,Fuel,0000100000,1000,2025-01-02,",
            "8,nan,Fuel,0000100000,1000,2025-02-30,",
            "9,,Fuel,0000100000,1000,2025-02-28,\"note, with \"\"quotes\"\"\"",
            "10,-3.5,Fuel,0000100000,1000,,",
            "11,1.00,Fuel",
            "99999999999999999999,1.00,Fuel,0000100000,1000,2025-01-02,",
            "12,1.00,Fuel,0000100000,1000,02.01.2025,"]
    p = {r.landing_id: r for r in LD.parse_landing(landing(spark, recs)).collect()}
    reasons = {i: p[i].reason for i in p}
    assert reasons == {1: None, 2: "expense_id", 3: "expense_id", 4: None, 5: None, 6: "field_count", 7: "amount",
                       8: "amount", 9: "amount", 10: None, 11: None, 12: "field_count", 13: "expense_id",
                       14: "posted_on"}
    assert p[1].is_header
    assert p[4].expense_id == 12 and p[5].expense_id is None and p[5].note == "x"
    assert p[10].amount is None and p[10].note == 'note, with "quotes"'
    assert p[11].amount == Decimal("-3.50") and p[11].posted_on is None and p[11].note is None


def test_ingest_law(spark):
    base = data_dir("sf0.01")
    src = read_table(spark, base, "expense_landing")
    headers = src.filter(F.col("record") == LD.HEADER).count()
    accepted = expenses.bronze_ingest(spark, base).count()
    rejected = expenses.schema_enforce_reject(spark, base).count()
    assert headers + accepted + rejected == src.count()
    assert rejected > 0


def test_refinement_provenance_and_rerun(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = expenses.run_refinement(spark, base, f"{root}/a")
    b = expenses.run_refinement(spark, base, f"{root}/b")
    for name in ("silver", "gold"):
        x, y = spark.read.parquet(a[name]), spark.read.parquet(b[name])
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    silver = spark.read.parquet(a["silver"])
    assert silver.filter(F.col("file_name").isNull() | F.col("load_batch").isNull() | F.col("landing_id").isNull()).count() == 0
    assert silver.count() == silver.select("expense_id").distinct().count()
    gold = expenses.gold_tax_summary(spark, base)
    lin = expenses.lineage_trace(spark, base).groupBy("expense_type", "month").agg(
        F.sum("n_rows").alias("n"), F.sum("amount").alias("a"))
    j = gold.join(lin, [gold.expense_type.eqNullSafe(lin.expense_type), gold.month.eqNullSafe(lin.month)], "full")
    assert j.filter(~F.col("n_expenses").eqNullSafe(F.col("n")) | ~F.col("total_amount").eqNullSafe(F.col("a"))).count() == 0


def change(cid, version, op, key, amount=None, etype=None, acct=None):
    return {"change_id": cid, "commit_version": version, "committed_at": T0, "op": op, "expense_id": key,
            "amount": None if amount is None else Decimal(amount), "expense_type": etype, "gl_account": acct,
            "batch_id": 1}


def test_as_of_insert_update_tombstone(spark):
    log = make_df(spark, EXPENSE_LOG, [
        change(1, 1, "insert", 7, "10.00", "Fuel"), change(2, 2, " UPDATE ", 7, "20.00", "Fuel"),
        change(3, 3, "delete", 7), change(4, 2, "upsert", 8, "5.00", "Rent"), change(5, 2, "merge", 8, "9.00"),
        change(6, 3, "update", 9, "1.00", "Fines"), change(7, 3, "delete", 10)])
    def at(v):
        return {r.expense_id: (r.amount, r.version) for r in V.as_of(log, v).collect()}

    assert at(1) == {7: (Decimal("10.00"), 1)}
    assert at(2) == {7: (Decimal("20.00"), 2), 8: (Decimal("5.00"), 2)}
    assert at(3) == {8: (Decimal("5.00"), 2), 9: (Decimal("1.00"), 3)}
    hist = {r.commit_version: (r.n_changes, r.n_deletes, r.live_rows) for r in V.history(log).collect()}
    assert hist == {1: (1, 0, 1), 2: (3, 0, 2), 3: (3, 2, 2)}
    restore = {r.expense_id: r.op for r in V.restore_changes(log, 1).collect()}
    assert restore == {7: "upsert", 8: "delete", 9: "delete"}


def test_versioned_laws_on_sf001(spark):
    base = data_dir("sf0.01")
    log = read_table(spark, base, "expense_log")
    top = V.latest_version(log)
    cur = V.as_of(log)
    assert V.as_of(log, top).exceptAll(cur).count() == 0
    hist = {r.commit_version: r.live_rows for r in V.history(log).collect()}
    for v in (1, 50, 120, top):
        assert hist[v] == V.as_of(log, v).count()
    # Applying the restore changes to the current table gives the table as of the version.
    ch = V.restore_changes(log, 100)
    restored = (cur.select("expense_id", *V.ROW_COLUMNS).join(ch.select("expense_id"), "expense_id", "left_anti")
                .unionByName(ch.filter(F.col("op") == "upsert").select("expense_id", *V.ROW_COLUMNS)))
    target = V.as_of(log, 100).select("expense_id", *V.ROW_COLUMNS)
    assert restored.exceptAll(target).count() == 0 and target.exceptAll(restored).count() == 0


def test_update_and_delete_jobs_append_versions(spark):
    base = data_dir("sf0.01")
    log = read_table(spark, base, "expense_log")
    top = V.latest_version(log)
    upd = expenses.update_where(spark, base)
    changed = upd.filter("changed")
    assert changed.filter((F.col("expense_type") != "Travel") | (F.col("version") != top + 1)).count() == 0
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = expenses.run_log_change(spark, log, changed.select("expense_id", *V.ROW_COLUMNS), "update", f"{root}/u")
    new_log = log.unionByName(spark.read.parquet(path))
    after = V.as_of(new_log)
    assert after.filter((F.col("expense_type") == "Fuel") & (F.col("amount") > 500)).count() == 0
    assert V.as_of(new_log, top).exceptAll(V.as_of(log)).count() == 0
    dele = expenses.delete_where(spark, base)
    assert dele.filter(F.col("expense_type") == "Fines").count() == 0
    removed = V.as_of(log).join(dele, "expense_id", "left_anti")
    path = expenses.run_log_change(spark, log, removed.select("expense_id"), "delete", f"{root}/d")
    assert V.as_of(log.unionByName(spark.read.parquet(path))).count() == dele.count()
