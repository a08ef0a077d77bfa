"""Retraining with reviewers' and correctors' decisions."""

from __future__ import annotations

import json

import pytest

from helpers import make_df
from ledgerflow.plans import scoring, training
from ledgerflow.plans.feedback import decided_categories, feedback_rows, retrain_with_feedback
from ledgerflow.sources.requests import parse_requests
from ledgerflow.sources.schemas import LINE_KEY, TABLES
from ledgerflow.sources.tables import read_table

NAMES = ["MTDPeriod", "DocumentNumber", "GLAccount", "PostingItem", "Ledger", "Entity/BU", "SourceDocumentNo"]


def request(i: int, kind: str, document: str, prediction: str | None, hour: int) -> dict:
    import datetime as dt
    body = dict.fromkeys(NAMES, "x") | {"DocumentNumber": document, "SourceDocumentNo": None, "Prediction": prediction}
    return {"request_id": i, "batch_id": i, "record_index": 0, "kind": kind, "body": json.dumps(body), "received_at": dt.datetime(2025, 1, 1, hour)}


def test_later_decisions_count_and_reviews_win_ties(spark):
    """Requests and lines made up for the test; document d has no line, and the text of c was restated."""
    import datetime as dt
    requests = make_df(spark, TABLES["correction_requests"], [
        request(1, "prediction", "a", "p", 1), request(2, "review", "a", "r", 1), request(3, "prediction", "b", "p", 2),
        request(4, "review", "b", "r", 1), request(5, "review", "c", None, 3), request(6, "prediction", "d", "p", 1)])
    assert parse_requests(requests).where("parsed").count() == 6
    assert {r.document_number: r.prediction for r in decided_categories(requests).collect()} == {"a": "r", "b": "p", "c": None, "d": "p"}
    lines = make_df(spark, TABLES["journal_lines"], [
        dict.fromkeys(LINE_KEY, "x") | {"source_document_no": None, "document_number": d, "line_id": i, "market": "M", "journal_text": f"text {i}",
                                        "extracted_at": dt.datetime(2025, 1, day)}
        for i, (d, day) in enumerate([("a", 1), ("b", 1), ("c", 2), ("c", 1), ("c", 2), ("e", 1), ("a", 1)])])
    assert sorted((r.row_id, r.journal_text, r.tax_category or "") for r in feedback_rows(lines, requests).collect()) == [
        ("line 1", "text 1", "p"), ("line 4", "text 4", ""), ("line 6", "text 6", "r")]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_equals_training_on_a_table_with_the_decisions(spark, folder, tmp_path, request):
    base = request.getfixturevalue(folder)
    found = {r.line_id: r for r in retrain_with_feedback(spark, base, model_dir=str(tmp_path / "new")).collect()}
    assert found
    lines, old = read_table(spark, base, "journal_lines"), read_table(spark, base, "journal_training")
    extra = feedback_rows(lines, read_table(spark, base, "correction_requests")).toPandas().to_dict("records")
    rows = [r | {"row_id": -1 - i} for i, r in enumerate(extra)]
    old.unionByName(make_df(spark, old.schema, rows)).write.parquet(f"{tmp_path}/in/journal_training.parquet")
    lines.write.parquet(f"{tmp_path}/in/journal_lines.parquet")
    read_table(spark, base, "account_map").write.parquet(f"{tmp_path}/in/account_map.parquet")
    before, after = ({r.line_id: r for r in scoring.score_documents(spark, d).collect()} for d in (base, f"{tmp_path}/in"))
    assert set(found) == {i for i in before if before[i].prediction != after[i].prediction}
    for i, r in found.items():
        assert (r.old_prediction, r.new_prediction) == (before[i].prediction, after[i].prediction)
        assert (r.old_confidence, r.new_confidence) == pytest.approx((before[i].confidence, after[i].confidence))
    # The stored models score lines like those trained within the job.
    stored = {r.line_id: r.prediction for r in scoring.score_documents(spark, base, models=str(tmp_path / "new")).collect()}
    assert stored == {i: r.prediction for i, r in after.items()}
    assert spark.read.parquet(f"{tmp_path}/new/registry").count() == training.model_registry(spark, f"{tmp_path}/in").count()


def test_without_decisions_nothing_changes(spark, sf0001, tmp_path):
    for name in ("journal_lines", "journal_training", "account_map", "correction_requests"):
        table = read_table(spark, sf0001, name)
        (table.limit(0) if name == "correction_requests" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert retrain_with_feedback(spark, str(tmp_path)).isEmpty()
