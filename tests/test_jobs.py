"""Jobs that write tables, approximate summaries, and the full scoring job."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from helpers import data_dir
from ledgerflow.plans import scoring, training
from ledgerflow.plans.scoring import RULE_REASONS


def test_run_training_writes_every_table(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/training"
    paths = training.run_training(spark, base, out)
    results = spark.read.parquet(paths["results"])
    assert results.count() == training.key_profile(spark, base).count()
    stats = spark.read.parquet(paths["models/terms"])
    trained = results.filter(F.col("type") == "trained").count()
    assert stats.select("market", "key").distinct().count() == trained
    priors = spark.read.parquet(paths["models/priors"])
    assert priors.groupBy("market", "key").agg(F.sum(F.exp("log_prior")).alias("p")) \
        .filter(F.abs(F.col("p") - 1) > 1e-9).count() == 0
    vocab = spark.read.parquet(paths["models/vocabulary"])
    assert vocab.filter(F.col("idf") < 1).count() == 0
    metrics = spark.read.parquet(paths["metrics"])
    assert metrics.filter(F.col("timestamp").isNull()).count() == 0
    assert metrics.filter(F.col("name") == "process_types").count() == results.select("market").distinct().count()
    assert spark.read.parquet(paths["registry"]).count() == results.select("market").distinct().count()
    assert spark.read.parquet(paths["unmatched_accounts"]).count() > 0


def test_score_journal_rules_override_model(spark):
    base = data_dir("sf0.01")
    out = scoring.score_journal(spark, base)
    rows = out.select("line_id", "rule", "prediction", "confidence", "class_probabilities", "influence_parameter",
                      "netoff", "threshold", "oper_unit_split", "key").collect()
    assert len(rows) == len({r.line_id for r in rows})
    hits = [r for r in rows if r.rule is not None]
    assert hits and all(r.confidence == 1.0 and r.class_probabilities == "N/A"
                        and r.influence_parameter == RULE_REASONS[r.rule] for r in hits)
    assert {r.prediction for r in hits if r.rule == 1} == {"FX"}
    assert {r.prediction for r in hits if r.rule == 2} <= {"Payment"}
    model = [r for r in rows if r.rule is None and r.class_probabilities not in ("", None)]
    for r in model[:200]:
        parts = [p.split(":") for p in r.class_probabilities.split(" | ")]
        assert [c for c, _ in parts] == sorted(c for c, _ in parts)
        assert abs(sum(float(p) for _, p in parts) - 1) < 1e-3
    kept = scoring.score_documents(spark, base).count()
    assert len(rows) <= kept


def test_scoring_from_stored_models_matches_training_in_job(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/training"
    paths = training.run_training(spark, base, out)
    assert paths["results"].startswith(out)
    fresh = {r.line_id: (r.prediction, r.confidence) for r in scoring.score_documents(spark, base).collect()}
    stored = {r.line_id: (r.prediction, r.confidence) for r in scoring.score_documents(spark, base, models=out).collect()}
    assert fresh.keys() == stored.keys()
    for k, (p, c) in fresh.items():
        assert stored[k][0] == p and abs(stored[k][1] - c) < 1e-12
    words = {r.line_id: r.influence for r in scoring.influence_words(spark, base, models=out).collect()}
    assert words == {r.line_id: r.influence for r in scoring.influence_words(spark, base).collect()}


def test_export_projection_and_registry_lookup(spark):
    import pytest
    base = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/training"
    training.run_training(spark, base, out)
    exported = scoring.scored_projection(spark, base, models=out)
    assert exported.columns[:3] == ["MTDPeriod", "DocumentNumber", "GLTBSource"]
    assert len(exported.columns) == 28 and exported.columns[-1] == "OperUnitSplit"
    market = spark.read.parquet(f"{out}/registry").first().market
    assert scoring.load_registry(spark, out, market).count() == 1
    with pytest.raises(LookupError):
        scoring.load_registry(spark, out, "XX0")
    with pytest.raises(ValueError):
        scoring.load_registry(spark, out, "")
