"""Stored tables that merges change part by part, and the scored output kept in one."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.merge import latest_per_key
from ledgerflow.plans import scored_output, training
from ledgerflow.sources import keyed_tables
from ledgerflow.sources.keyed_tables import KeyedTable
from ledgerflow.sources.schemas import LINE_KEY
from ledgerflow.sources.snapshots import SnapshotTable


def files(root: str) -> set[str]:
    return {str(p) for p in Path(root).rglob("*.parquet")}


def test_a_late_row_rewrites_one_part(spark, tmp_path):
    def latest(stored, rows):
        return latest_per_key(rows if stored is None else stored.unionByName(rows), ["id", "period"], ["n"])
    table = KeyedTable(spark, str(tmp_path / "t"), ["id", "period"], "period", splits=8)
    rows = spark.range(400).select("id", F.when(F.col("id") % 40 > 0, F.concat(F.lit("2025/"), F.col("id") % 3)).alias("period"), F.lit(1).alias("n"))
    assert table.read() is None
    assert 24 < table.merge(rows, latest) <= 32  # few rows lack a period
    before = files(table.root)
    assert table.merge(rows, latest) == 0 and files(table.root) == before
    assert table.merge(rows.limit(0), latest) == 0
    assert table.merge(rows.where("id = 7").withColumn("n", F.lit(2)), latest) == 1
    assert len(before - files(table.root)) == len(files(table.root) - before) == 1
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (400, 401)
    with pytest.raises(ValueError):
        KeyedTable(spark, str(tmp_path / "t"), ["id"], "period")


def test_deliveries_and_their_corrections_stay_in_the_scored_output(spark, sf0001, tmp_path):
    """Two halves of the journal come one after the other, then an incomplete correction (made up)."""
    models = str(tmp_path / "models")
    training.run_training(spark, sf0001, models)
    halves = []
    for half in (0, 1):
        folder = tmp_path / f"delivery{half}"
        folder.mkdir()
        for table in Path(sf0001).glob("*.parquet"):
            if table.name not in ("journal_lines.parquet", "correction_requests.parquet"):
                (folder / table.name).symlink_to(table)
        lines = spark.read.parquet(f"{sf0001}/journal_lines.parquet")
        lines.where(F.crc32(F.col("document_number").cast("binary")) % 2 == half).write.parquet(f"{folder}/journal_lines.parquet")
        requests = spark.read.parquet(f"{sf0001}/correction_requests.parquet")
        requests = requests if half == 0 else requests.limit(1).withColumns(
            {"body": F.lit(json.dumps({"MTDPeriod": "2025001"})), "kind": F.lit("prediction"), "batch_id": F.lit(-5).cast("long")})
        requests.write.parquet(f"{folder}/correction_requests.parquet")
        halves.append(str(folder))
    target, report = str(tmp_path / "scored"), str(tmp_path / "report")
    scored_output.run_scored_corrections(spark, halves[0], target, report)  # before any line is there
    for folder in halves:
        assert scored_output.run_scored_output(spark, folder, target, models) > 0
    assert scored_output.run_scored_output(spark, halves[0], target, models) == 0
    whole = scored_output.apply_corrections(scored_output.latest_scored(spark, sf0001, models=models),
                                            scored_output.correct_predictions(spark, halves[0]))
    # Net-off and threshold look at a delivery as a whole, and the fourth rule at the threshold.
    columns = [*LINE_KEY, "line_id", "amount", "expense_type", "correction_batch", "extracted_at"]
    stored = scored_output.stored_output(spark, target).read()
    assert stored.select(columns).exceptAll(whole.select(columns)).isEmpty() and stored.count() == whole.count()
    assert scored_output.run_scored_corrections(spark, halves[1], target, report) == 0
    rejected = SnapshotTable(spark, report).read().collect()
    assert {r.batch_id for r in rejected} == {-5} and "DocumentNumber" in {r.key_name for r in rejected}


def test_a_first_merge_writes_its_rows_aside_once(spark, tmp_path, monkeypatch):
    """Nothing is replaced yet, so the merged rows go straight to the table."""
    aside, write = [], keyed_tables.cut_lineage
    monkeypatch.setattr(keyed_tables, "cut_lineage", lambda df, name: aside.append(name) or write(df, name))
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], "id")
    table.merge(spark.range(3), lambda stored, rows: rows)
    assert aside == ["merge-input"] and table.read().count() == 3
