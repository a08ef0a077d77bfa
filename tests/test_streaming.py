"""Streaming jobs: any micro-batch split and a stop/restart give the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import data_dir, rows_of_spark, sort_key
from ledgerflow.plans import corrections
from ledgerflow.sources.schemas import LINE_KEY
from ledgerflow.sources.snapshots import SnapshotTable
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import jobs as J


def land_in_parts(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a random row order; returns the list of part folders."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, paths, source):
    """Copy landed part folders into the stream source folder (one file per part)."""
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


def same(a, b):
    return sorted(rows_of_spark(a), key=sort_key) == sorted(rows_of_spark(b), key=sort_key)


def test_lines_dedup_with_restart(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_table(spark, base, "journal_lines")
    parts = land_in_parts(spark, lines, f"{root}/landed", 5, seed=7)
    src, ck, table = f"{root}/source", f"{root}/ck", f"{root}/table"
    feed(spark, parts[:2], src)
    J.run_lines_dedup(spark, src, table, ck, max_files_per_trigger=1)
    feed(spark, parts[2:], src)
    J.run_lines_dedup(spark, src, table, ck, max_files_per_trigger=1)
    got = J.current_lines_table(spark, table).read()
    expected = J.merge_current_lines(None, lines)
    assert got.count() == got.select(*LINE_KEY).distinct().count()
    assert same(got.select(*J.CURRENT_LINE_COLUMNS), expected.select(*J.CURRENT_LINE_COLUMNS))


def test_corrections_stream_matches_batch(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = read_table(spark, base, "correction_requests")
    parts = land_in_parts(spark, reqs, f"{root}/landed", 5, seed=11)
    src, ck, work = f"{root}/source", f"{root}/ck", f"{root}/work"
    feed(spark, parts[:2], src)
    J.run_corrections_stream(spark, src, work, ck, max_files_per_trigger=1)
    feed(spark, parts[2:], src)
    J.run_corrections_stream(spark, src, work, ck, max_files_per_trigger=1)
    got = SnapshotTable(spark, f"{work}/target").read().select(*corrections.CORRECTION_COLUMNS)
    assert same(got, corrections.correct_predictions(spark, base))


def test_score_stream_agrees_with_batch_scoring(spark):
    from ledgerflow.plans import finance_rules, scoring, training
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    training.run_training(spark, base, f"{root}/models")
    lines = read_table(spark, base, "journal_lines")
    parts = land_in_parts(spark, lines, f"{root}/landed", 3, seed=5)
    src, ck, table = f"{root}/source", f"{root}/ck", f"{root}/table"
    feed(spark, parts[:1], src)
    J.run_score_stream(spark, src, base, f"{root}/models", table, ck, max_files_per_trigger=1)
    feed(spark, parts[1:], src)
    J.run_score_stream(spark, src, base, f"{root}/models", table, ck, max_files_per_trigger=1)
    got = {r.line_id: r for r in J.scored_lines_table(spark, table).read().collect()}
    assert len(got) == len({(r.mtd_period, r.document_number, r.gl_account, r.posting_item, r.ledger, r.entity_bu,
                             r.source_document_no) for r in got.values()})
    current = {r.line_id for r in J.merge_current_lines(None, lines).collect()}
    assert set(got) <= current
    docs = {r.line_id: r for r in scoring.score_documents(spark, base, models=f"{root}/models").collect()}
    rules = {r.line_id: r for r in finance_rules.overwrite_rules(spark, base).collect()}
    for lid, r in got.items():
        if rules[lid].rule is None:
            assert r.rule is None and r.prediction == docs[lid].prediction
            assert abs(r.confidence - docs[lid].confidence) < 1e-12
        else:
            assert r.rule == rules[lid].rule and r.prediction == rules[lid].prediction and r.confidence == 1.0
