"""tf-idf and naive Bayes against a plain-Python computation, plus their laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from helpers import data_dir
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS, seasonal_words
from ledgerflow.plans import scoring, training

SEASONAL = set(seasonal_words(DEFAULT_SEASONAL_WORDS))


def py_tokens(text):
    words = regex.sub(r"[^\p{L}\p{N}_]", " ", (text or "").lower()).split(" ")
    return [w for w in words if w and w not in SEASONAL and len(w) >= 2]


def py_models(rows):
    """Per (market, key): idf, class priors and term log-probabilities, computed directly."""
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.market, r.key)].append(r)
    models = {}
    for k, rs in by_key.items():
        if not any(py_tokens(r.journal_text) for r in rs) or len({r["class"] for r in rs}) < 2:
            continue
        n = len(rs)
        df = Counter(t for r in rs for t in set(py_tokens(r.journal_text)))
        idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}
        classes = sorted({r["class"] for r in rs})
        ws = {c: defaultdict(float) for c in classes}
        for r in rs:
            tf = Counter(py_tokens(r.journal_text))
            raw = {t: c * idf[t] for t, c in tf.items()}
            norm = math.sqrt(sum(v * v for v in raw.values()))
            for t, v in raw.items():
                ws[r["class"]][t] += v / norm
        v_size = len(idf)
        prior = {c: math.log(sum(1 for r in rs if r["class"] == c) / n) for c in classes}
        logp = {c: {t: math.log(ws[c][t] + 1) - math.log(sum(ws[c].values()) + v_size) for t in idf} for c in classes}
        models[k] = (idf, prior, logp)
    return models


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def models(spark, base):
    return py_models(training.keyed_rows(spark, base).collect())


def test_term_stats_match_plain_python(spark, base, models):
    stats = training.train_term_stats(spark, base).collect()
    assert len(stats) == sum(len(lp) * len(lp[next(iter(lp))]) for _, _, lp in models.values())
    for r in stats:
        idf, prior, logp = models[(r.market, r.key)]
        assert r.log_prior == pytest.approx(prior[r["class"]], abs=1e-9)
        assert r.log_prob == pytest.approx(logp[r["class"]][r.term], abs=1e-9)


def test_scores_match_plain_python(spark, base, models):
    lines = {r.line_id: r.journal_text for r in
             spark.read.parquet(base + "/journal_lines.parquet").select("line_id", "journal_text").collect()}
    scored = scoring.score_documents(spark, base).collect()
    checked = 0
    for r in scored:
        m = models.get((r.market, r.key))
        if m is None:
            continue
        idf, prior, logp = m
        tf = Counter(t for t in py_tokens(lines[r.line_id]) if t in idf)
        raw = {t: c * idf[t] for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        score = {c: prior[c] + sum(v / norm * logp[c][t] for t, v in raw.items()) for c in prior}
        top = max(score.values())
        z = sum(math.exp(s - top) for s in score.values())
        probs = {c: math.exp(s - top) / z for c, s in score.items()}
        best = sorted(probs, key=lambda c: (-probs[c], c))[0]
        assert r.prediction == best
        assert r.confidence == pytest.approx(probs[best], abs=1e-9)
        checked += 1
    assert checked > 1000


def test_tfidf_rows_are_unit_vectors(spark, base):
    t = training.tfidf_terms(spark, base)
    norms = t.groupBy("market", "key", "row_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert norms.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_log_probs_are_distributions(spark, base):
    s = training.train_term_stats(spark, base)
    sums = s.groupBy("market", "key", "class").agg(F.sum(F.exp("log_prob")).alias("p"))
    assert sums.filter(F.abs(F.col("p") - 1) > 1e-9).count() == 0


def test_class_probabilities_law(spark, base):
    probs = scoring.class_probabilities(spark, base)
    docs = scoring.score_documents(spark, base)
    per_line = probs.groupBy("line_id").agg(F.sum("probability").alias("s"), F.max("probability").alias("m"))
    assert per_line.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    joined = per_line.join(docs, "line_id")
    assert joined.filter(F.abs(F.col("m") - F.col("confidence")) > 1e-12).count() == 0


def test_single_class_and_no_model_lines(spark, base):
    docs = scoring.score_documents(spark, base)
    cov = scoring.key_coverage(spark, base).agg(F.sum("n_single"), F.sum("n_none")).first()
    assert docs.filter(F.col("confidence") == 1.0).count() >= cov[0]
    assert docs.filter(F.col("prediction").isNull() & (F.col("confidence") == 0.0)).count() == cov[1]


def test_influence_words_are_sorted_known_words(spark, base):
    infl = scoring.influence_words(spark, base).collect()
    for r in infl:
        words = r.influence.split(", ") if r.influence else []
        assert words == sorted(words) and len(words) == r.n_words <= 10
