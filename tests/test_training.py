"""Hold-out split, evaluation and training reports."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from helpers import data_dir
from ledgerflow.operators import holdout as H
from ledgerflow.plans import training


def keyed(spark, spec):
    """Rows (market, key, row_id, class) from {key: {class: count}}."""
    rows, i = [], 0
    for key, classes in spec.items():
        for cls, n in classes.items():
            for _ in range(n):
                i += 1
                rows.append(("M", key, i, cls))
    return spark.createDataFrame(rows, "market string, key string, row_id long, class string")


def profile(spark, spec):
    rows = []
    for key, classes in spec.items():
        n = sum(classes.values())
        rows.append(("M", key, n, len(classes) > 1 and min(classes.values()) >= 5))
    return spark.createDataFrame(rows, "market string, key string, n_rows long, stratified boolean")


def test_split_sizes(spark):
    spec = {"k4": {"a": 4, "b": 9}, "k5": {"a": 5, "b": 6}, "k11": {"a": 6, "b": 5}, "k3": {"a": 1, "b": 2},
            "kx": {"a": 7, "b": 7, "c": 8}}
    s = H.split(keyed(spark, spec), profile(spark, spec), "row_id")
    got = {(r.key, r["class"]): r.t for r in s.groupBy("key", "class").agg(F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    for key, classes in spec.items():
        n = sum(classes.values())
        assert sum(got[(key, c)] for c in classes) == math.ceil(0.2 * n)
    assert got[("k5", "a")] == 1 and got[("k5", "b")] == 2          # stratified: floor 1+1, remainder to b (6 mod 5 = 1 > 0)
    assert got[("k11", "a")] + got[("k11", "b")] == 3
    assert got[("kx", "a")] == 2 and got[("kx", "b")] == 1 and got[("kx", "c")] == 2   # 1.4, 1.4, 1.6 -> c first, then a


def test_split_ignores_order_and_partitioning(spark):
    spec = {"k": {"a": 40, "b": 23}, "j": {"a": 3, "b": 30}}
    rows = keyed(spark, spec)
    a = {r.row_id: r.is_test for r in H.split(rows, profile(spark, spec), "row_id").collect()}
    b = {r.row_id: r.is_test for r in H.split(rows.repartition(7).orderBy(F.rand(3)), profile(spark, spec), "row_id").collect()}
    assert a == b


def test_macro_f1_counts_labels_only_predicted(spark):
    tp = spark.createDataFrame([("M", "k", "a", "a"), ("M", "k", "a", "c"), ("M", "k", "b", "b")],
                               "market string, key string, class string, prediction string")
    out = {r.label: r for r in H.evaluate(tp).collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["c"].f1 == 0 and out["c"].support == 0
    assert out["a"].recall == 0.5 and out["a"].precision == 1.0
    assert abs(out["a"].macro_f1 - (2 / 3 + 1 + 0) / 3) < 1e-12
    assert abs(out["a"].accuracy - 2 / 3) < 1e-12


def test_results_are_consistent(spark):
    base = data_dir("sf0.01")
    res = training.train_tax_models(spark, base)
    prof = {(r.market, r.key): r for r in training.key_profile(spark, base).collect()}
    for r in res.collect():
        p = prof[(r.market, r.key)]
        assert r.n_rows == p.n_rows
        if r.type == "trained":
            assert r.test_size == math.ceil(0.2 * r.n_rows) and r.train_size + r.test_size == r.n_rows
            assert 0 <= r.test_accuracy <= 1 and 0 <= r.test_f1_macro <= 1
        elif r.type == "single_class":
            assert p.single_class and r.train_size == r.n_rows and r.test_size == 0 and r.class_found
        else:
            assert r.train_size is None and r.test_accuracy is None


def test_split_matches_results(spark):
    base = data_dir("sf0.01")
    split = training.split_stratified(spark, base).groupBy("market", "key").agg(
        F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t"))
    res = training.train_tax_models(spark, base).filter(F.col("type") == "trained")
    j = split.join(res, ["market", "key"], "full")
    assert j.filter(F.col("n").isNull() | F.col("type").isNull() | (F.col("t") != F.col("test_size"))).count() == 0


def test_summary_metric_and_registry(spark):
    base = data_dir("sf0.01")
    res = training.train_tax_models(spark, base)
    summ = {r.market: r for r in training.train_summary(spark, base).collect()}
    for m, s in summ.items():
        rows = res.filter(F.col("market") == m).collect()
        assert s.groups == len(rows)
        assert s.models == s.multi_class + s.single_class
        assert s.rows_loaded == sum(r.n_rows for r in rows if r.type != "skipped_vocab")
    metrics = training.metric_rows(spark, base)
    assert metrics.filter(F.col("step") == 9999).count() == 7 * len(summ)
    keys = metrics.filter(F.col("step").between(1, 9998)).count()
    assert keys == res.count()
    reg = {r.market: r for r in training.model_registry(spark, base).collect()}
    for m, r in reg.items():
        assert r.n_models == summ[m].models and r.model_keys == sorted(r.model_keys)


def test_vocab_estimate_within_five_percent(spark):
    base = data_dir("sf0.01")
    est = {(r.market, r.key): r.vocab_size for r in training.approx_key_vocab(spark, base).collect()}
    exact = training.tfidf_terms(spark, base).groupBy("market", "key").agg(F.countDistinct("term").alias("v"))
    for r in exact.collect():
        assert abs(est[(r.market, r.key)] - r.v) <= 0.05 * r.v


def test_bucketed_ranking_equals_full_sort(spark):
    # One large key (most rows) and a small one: the picked rows must be exactly the
    # first rows by (hash, id) that a full sort of each part would give.
    spec = {"big": {"a": 9000, "b": 3001}, "small": {"a": 3, "b": 4}}
    rows = keyed(spark, spec)
    got = {r.row_id: r.is_test for r in H.split(rows, profile(spark, spec), "row_id").collect()}
    hashed = rows.withColumn("h", F.md5(F.col("row_id").cast("string"))).collect()
    quotas = {("big", "a"): 1800, ("big", "b"): 601}   # 2401 test rows: the remainder goes to b (3001 mod 5 = 1)
    expected = {}
    for (key, cls), q in quotas.items():
        part = sorted((r.h, r.row_id) for r in hashed if r.key == key and r["class"] == cls)
        expected.update({rid: i < q for i, (_, rid) in enumerate(part)})
    small = sorted((r.h, r.row_id) for r in hashed if r.key == "small")
    expected.update({rid: i < 2 for i, (_, rid) in enumerate(small)})
    assert got == expected


def test_multi_market_defaults_equal_single_run_and_params_apply(spark):
    base = data_dir("sf0.01")
    a = training.train_tax_models(spark, base)
    b = training.train_multi_market(spark, base)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    params = spark.createDataFrame(
        [("EU2", ["AP"], ["Deductible", "Non-deductible"]), ("NA1", ["EXP", "GL"], ["Deductible", "Non-deductible"])],
        "market string, process_types array<string>, allowed_classes array<string>")
    c = training.train_multi_market(spark, base, params)
    assert {r.market for r in c.select("market").distinct().collect()} == {"EU2", "NA1"}
    # EU2 with process type AP only and without its two extra classes.
    expected = (training.keyed_rows(spark, base, ["AP"]).filter("market = 'EU2'")
                .filter(F.col("class").isin("Deductible", "Non-deductible"))
                .groupBy("key").agg(F.count("*").alias("n_rows")))
    got = c.filter("market = 'EU2'").select("key", "n_rows")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
