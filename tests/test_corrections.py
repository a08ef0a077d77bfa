"""Correction batches: parsing, key reports, latest-per-key upserts, idempotent writes."""

from __future__ import annotations

import json
import tempfile

from helpers import data_dir, make_df
from ledgerflow.plans import corrections
from ledgerflow.sources.schemas import ACCOUNT_MAP, CORRECTION_REQUESTS, MAPPING_REQUESTS
from ledgerflow.sources.snapshots import SnapshotTable

KEY = {"MTDPeriod": "2025001", "DocumentNumber": "1", "GLAccount": "A", "PostingItem": "001", "Ledger": "0L",
       "Entity/BU": "1000", "SourceDocumentNo": "S1"}


def req(i, batch, idx, body, kind="prediction", sec=0):
    import datetime as dt
    return {"request_id": i, "batch_id": batch, "record_index": idx, "kind": kind,
            "received_at": dt.datetime(2025, 1, 1, 0, 0, sec), "body": body if isinstance(body, str) else json.dumps(body)}


def requests(spark):
    # Made-up request bodies for the test, including a truncated one.
    return make_df(spark, CORRECTION_REQUESTS, [
        req(1, 10, 0, {**KEY, "Prediction": "Deductible", "Confidence": 0.5}),
        req(2, 10, 1, {**KEY, "Prediction": "FX", "Confidence": "0.75"}),                  # same key later in batch
        req(3, 11, 0, {**KEY, "DocumentNumber": "2", "Prediction": "X", "Confidence": "n/a"}),
        req(4, 12, 0, {**{k: v for k, v in KEY.items() if k != "Ledger"}, "Prediction": "Y"}),  # absent key
        req(5, 12, 1, {**KEY, "DocumentNumber": "3", "Prediction": "Z"}),
        req(6, 13, 0, '{"MTDPeriod": "2025001", "Docu'),                                    # truncated
        req(7, 14, 0, {**KEY, "SourceDocumentNo": None, "Prediction": "N"}),              # present null is a value
        req(8, 15, 0, {**KEY, "Prediction": "R", "ModelPrediction": "FX", "Reviewer": "r1"}, kind="review"),
    ])


def test_parse_and_missing_keys(spark):
    from ledgerflow.sources.requests import parse_requests
    out = {r.request_id: r for r in parse_requests(requests(spark)).collect()}
    assert out[1].confidence == 0.5 and out[2].confidence == 0.75 and out[3].confidence is None
    assert out[4].missing_keys == 1 and out[6].missing_keys == 7 and not out[6].parsed
    assert out[7].missing_keys == 0 and out[7].source_document_no is None
    assert out[8].model_prediction == "FX" and out[8].comment is None


def test_key_report(spark):
    rows = {(r.request_id, r.key_name): r for r in corrections.key_problems(requests(spark)).collect()}
    assert rows[(4, "Ledger")].reason == "absent" and rows[(4, "Ledger")].batch_rejected
    assert rows[(6, "(body)")].reason == "unparsable" and rows[(6, "(body)")].batch_rejected
    assert rows[(7, "SourceDocumentNo")].reason == "null" and not rows[(7, "SourceDocumentNo")].batch_rejected
    assert len(rows) == 3


def test_latest_per_key_and_whole_batch_rejection(spark):
    out = corrections.accepted_latest(requests(spark), "prediction", corrections.CORRECTION_COLUMNS).collect()
    by_doc = {(r.document_number, r.source_document_no): r for r in out}
    assert by_doc[("1", "S1")].prediction == "FX" and by_doc[("1", "S1")].confidence == 0.75
    assert ("3", "S1") not in by_doc            # batch 12 rejected whole
    assert by_doc[("1", None)].prediction == "N"
    assert len(out) == 3


def test_upsert_job_is_idempotent(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = corrections.run_correct_predictions(spark, base, f"{root}/target", f"{root}/rejected")
    second = corrections.run_correct_predictions(spark, base, f"{root}/target", f"{root}/rejected")
    assert first == second == {"version": 1}
    table = SnapshotTable(spark, f"{root}/target").read()
    assert table.count() == table.select(*corrections.LINE_KEY).distinct().count()
    assert table.count() == corrections.correct_predictions(spark, base).count()
    review = corrections.run_review_upsert(spark, base, f"{root}/reviews", f"{root}/rejected_reviews")
    assert review == {"version": 1}
    assert SnapshotTable(spark, f"{root}/reviews").read().count() == corrections.review_upsert(spark, base).count()


def test_mapping_upsert(spark):
    import datetime as dt
    amap = make_df(spark, ACCOUNT_MAP, [
        {"seq": 1, "account": "A", "process_type": "AP", "market": "M", "expense_type": "Old"},
        {"seq": 2, "account": "A", "process_type": "AP", "market": "M", "expense_type": "Old2"},
        {"seq": 3, "account": "B", "process_type": "AP", "market": "M", "expense_type": "Keep"},
        {"seq": 4, "account": None, "process_type": "AP", "market": "M", "expense_type": "NullAcct"},
    ])
    t = dt.datetime(2025, 1, 1)
    reqs = make_df(spark, MAPPING_REQUESTS, [
        {"request_id": 10, "batch_id": 1, "received_at": t, "account": " A ", "process_type": "AP", "market": "M",
         "expense_type": "New1"},
        {"request_id": 11, "batch_id": 1, "received_at": t, "account": "A", "process_type": "AP", "market": "M",
         "expense_type": " New2 "},
        {"request_id": 12, "batch_id": 1, "received_at": t, "account": "C", "process_type": " ", "market": "M",
         "expense_type": "Bad"},
    ])
    out = corrections.upsert_mapping(amap, reqs).collect()
    assert sorted(((r.origin, r.account or "", r.expense_type, r.ref or 0) for r in out)) == [
        ("existing", "", "NullAcct", 0), ("existing", "B", "Keep", 0), ("request", "A", "New2", 11)]
    checks = {r.request_id: r.missing for r in corrections.mapping_checks(reqs).collect()}
    assert checks == {10: "", 11: "", 12: "process_type"}


def test_corrections_by_market_counts(spark):
    base = data_dir("sf0.01")
    out = corrections.corrections_by_market(spark, base).collect()
    total = corrections.correct_predictions(spark, base).count()
    unmatched = [r for r in out if r.market is None]
    assert len(unmatched) == 1
    assert sum(r.n_keys for r in out) >= total


def test_review_agreement_f1(spark):
    out = {r.label: r for r in corrections.review_agreement(spark, data_dir("sf0.01")).collect()}
    for r in out.values():
        assert r.n_agree <= min(r.n_reviewed, r.n_model)
        if r.precision + r.recall > 0:
            assert abs(r.f1 - 2 * r.precision * r.recall / (r.precision + r.recall)) < 1e-12
