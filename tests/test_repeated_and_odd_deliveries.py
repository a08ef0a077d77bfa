"""Saves and corrections that come in several deliveries or out of order, and odd texts; rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import make_df
from ledgerflow.functions.scalars import DIGITS, parse_amount
from ledgerflow.operators import naive_bayes as NB
from ledgerflow.plans import corrections, scored_output, scoring
from ledgerflow.sources.landing import split_record
from ledgerflow.sources.requests import parse_requests
from ledgerflow.sources.schemas import ACCOUNT_MAP, CORRECTION_REQUESTS, LINE_KEY, MAPPING_REQUESTS
from ledgerflow.sources.snapshots import SnapshotTable

KEY = {"MTDPeriod": "2025001", "DocumentNumber": "1", "GLAccount": "A", "PostingItem": "001", "Ledger": "0L",
       "Entity/BU": "1000", "SourceDocumentNo": None}


def at(minute: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, 0, minute)


def deliver(spark, folder, requests, accounts=()):
    """A data folder with one delivery of requests."""
    kind = MAPPING_REQUESTS if "account" in requests[0] else CORRECTION_REQUESTS
    name = "mapping_requests" if kind is MAPPING_REQUESTS else "correction_requests"
    make_df(spark, kind, requests).write.parquet(f"{folder}/{name}.parquet")
    make_df(spark, ACCOUNT_MAP, list(accounts)).write.parquet(f"{folder}/account_map.parquet")
    return str(folder)


def correction(number: int, minute: int, prediction: str) -> dict:
    return {"request_id": number, "batch_id": number, "record_index": 0, "kind": "prediction", "received_at": at(minute),
            "body": json.dumps(KEY | {"Prediction": prediction, "Confidence": 1})}


def test_later_mapping_saves_keep_earlier_ones(spark, tmp_path):
    def save(number, account, minute=None):
        return {"request_id": number, "batch_id": number, "received_at": at(minute or number), "account": account, "process_type": "AP",
                "market": "M", "expense_type": f"type {number}"}
    old = [{"seq": 1, "account": "C", "process_type": "AP", "market": "M", "expense_type": "old"}]
    first, second = deliver(spark, tmp_path / "1", [save(1, "A")], old), deliver(spark, tmp_path / "2", [save(2, "B")], old)
    target, report = str(tmp_path / "target"), str(tmp_path / "report")
    versions = [corrections.run_mapping_upsert(spark, d, target, report)["version"] for d in (first, second, second, first)]
    assert versions == [1, 2, 2, 2]
    rows = {r.account: r.expense_type for r in SnapshotTable(spark, target).read().collect()}
    assert rows == {"A": "type 1", "B": "type 2", "C": "old"}
    assert SnapshotTable(spark, report).versions() == [1]
    # Received later, although its id is smaller than that of the stored save.
    later = deliver(spark, tmp_path / "3", [save(0, "B", 30)], old)
    for folder in (later, second):
        corrections.run_mapping_upsert(spark, folder, target, report)
    assert {r.account: r.expense_type for r in SnapshotTable(spark, target).read().collect()}["B"] == "type 0"


def test_older_correction_never_replaces_a_newer_one(spark, tmp_path):
    new, old = deliver(spark, tmp_path / "1", [correction(2, 20, "new")]), deliver(spark, tmp_path / "2", [correction(1, 10, "old")])
    for folder in (new, old):
        corrections.run_correct_predictions(spark, folder, str(tmp_path / "t"), str(tmp_path / "r"))
    assert [r.prediction for r in SnapshotTable(spark, str(tmp_path / "t")).read().collect()] == ["new"]

    table = scored_output.stored_output(spark, str(tmp_path / "scored"))
    line = dict(zip(LINE_KEY, ("2025001", "1", "A", "001", "0L", "1000", None)))
    scored = [line | {"line_id": 7, "prediction": "model", "confidence": 0.5}, line | {"line_id": 8, "mtd_period": "2025002", "prediction": "model"}]
    table.merge(make_df(spark, spark.createDataFrame([], scored_output.STORED_SCHEMA).schema, scored), scored_output.merge_scored)
    report = str(tmp_path / "report")
    changed = [scored_output.run_scored_corrections(spark, folder, table.root, report) for folder in (new, old, new)]
    assert changed == [1, 0, 0]
    assert sorted((r.line_id, r.prediction, r.confidence, r.correction_batch) for r in table.read().collect()) == [
        (7, "new", 1.0, 2), (8, "model", None, None)]


def test_only_a_whole_json_object_is_a_body(spark):
    good = json.dumps(KEY)
    bodies = [good, good + " trailing", good + good, good + "," + good, good.replace('"', "'"), f" {good}\n"]
    bodies += [json.dumps(KEY | {"Confidence": c}) for c in ("0.9d", "NaN", " 0.25 ", 0.5)]
    rows = [{"request_id": i, "batch_id": i, "record_index": 0, "kind": "prediction", "received_at": at(0), "body": b}
            for i, b in enumerate(bodies)]
    found = {r.request_id: r for r in parse_requests(make_df(spark, CORRECTION_REQUESTS, rows)).collect()}
    assert [found[i].parsed for i in range(6)] == [True, False, False, False, False, True]
    assert [found[i].confidence for i in range(6, 10)] == [None, None, 0.25, 0.5]


def test_long_quoted_fields_parse(spark):
    long, quotes = "x,y" * 33_334, '""' * 50_000
    records = [f'1,"{long}",b', f'1,"{quotes}",b', 'a,"b ""c"", d",', '"",,"x"']
    rows = spark.createDataFrame([(r,) for r in records], "record string").select(split_record("record").alias("f")).collect()
    assert [r.f for r in rows] == [["1", long, "b"], ["1", '"' * 50_000, "b"], ["a", 'b "c", d', ""], ["", "", "x"]]


def test_line_break_after_digits_is_no_number(spark):
    row = spark.createDataFrame([("12\n",)], "t string").select(F.col("t").rlike(DIGITS), parse_amount("t")).first()
    assert row[0] is False and row[1] == 12  # amounts are trimmed first


def test_models_learn_classes_beyond_the_usual_ones(spark):
    rows = spark.createDataFrame([("M", "K", i, c, t) for i, (c, t) in enumerate(
        [("Capital", "new machine"), ("Capital", "machine hall"), ("Deductible", "train ticket")])],
        "market string, key string, row_id long, class string, journal_text string")
    model = NB.fit(rows, "row_id", [])
    assert model.classes == ["Deductible", "Capital"]
    scored = NB.score(rows, model, "row_id", []).orderBy("row_id").collect()
    assert [r.prediction for r in scored] == ["Capital", "Capital", "Deductible"]


def test_probabilities_are_plain_decimals(spark):
    frame = spark.createDataFrame([([("A", 0.0005), ("B", 0.5), ("C", 1.0), ("D", 0.0)],)], "p array<struct<class:string,probability:double>>")
    assert frame.select(scoring.probability_text(F.col("p"))).first()[0] == "A:0.0005 | B:0.5 | C:1.0 | D:0.0"
