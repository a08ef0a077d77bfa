"""URL judgements and vector search against plain computations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import top_k, url_filter

RULES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("block", "net", "/x")]


def test_urls_follow_the_longest_rule_and_then_the_list(spark):
    urls = ["http://a.com/en/", "HTTPS://Www.Shop.COM/en/1?x#y", "http://shop.com/de", "http://shop.com", "http://a.net/xy", "http://a.net/y",
            "https://www.bad.org/p/?b=2&utm_source=q&a=1#top", "http://bad.org/p?a=1&b=2", "http://bad.org/p", "no url", "", None, "http://bad.org/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.org/p/?a=1&b=2",), ("http://bad.org/p/?a=1&b=2",), (None,)], "url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, listed, RULES).collect()}
    assert [rows[i].rule for i in range(6)] == ["com/", "shop.com/en/", "com/", None, "net/x", None]
    assert [rows[i].verdict for i in range(13)] == ["allow", "block", "allow", "allow", "block", "allow", "block", "block"] + ["allow"] * 5
    assert (rows[1].host, rows[1].path, rows[11].host, rows[11].path) == ("www.shop.com", "/en/1", "", "")
    assert url_filter.judge_urls(pages.limit(0), listed.limit(0), RULES).count() == 0


def test_best_vectors_are_exact_with_ties(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(700, 5)), 1)
    vectors[100:300] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None, 1.0]), (902, [float("nan")]), (903, [float("inf")])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, top_k.highest_products(frame, F.col("vec_id") % 50 == 0, k=7).collect()))
    whole = np.floor(1024 * vectors).astype(int)
    expected = []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        expected += [(q, n, i, scores[i]) for n, i in enumerate(best, 1)]
    assert found == expected
    assert top_k.highest_products(frame.limit(0), F.lit(True)).count() == 0
