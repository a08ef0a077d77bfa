"""Hard negatives against a plain search over all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.hard_negatives import LOWEST, Bucket, hard_negatives


def plain_search(ids, labels, vectors, anchors, positives, negatives):
    found = []
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [tuple(map(int, (ids[a], ids[p], n, ids[i], scores[p], scores[i]))) for n, i in enumerate(near[:negatives], 1)]
    return sorted(found)


def test_negatives_are_exact_with_ties_unequal_lengths_and_unusable_rows(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(900, 6)) * rng.exponential(size=(900, 1)), 1)
    vectors[100:400] = vectors[5]  # a vector that a third of the rows share
    labels = rng.integers(0, 3, 900)
    unusable = [(2000, 1, None), (2001, 1, [None, 1.0]), (2002, 1, [float("nan")]), (2003, 1, [float("inf")]), (2004, None, [1.0]), (None, 1, [1.0])]
    rows = [(i, int(y), v.tolist()) for i, (y, v) in enumerate(zip(labels, vectors))] + unusable
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("as it was"))
    found = hard_negatives(frame, F.col("vec_id") % 40 == 0, positives=3, negatives=4)
    expected = plain_search(np.arange(900), labels, np.floor(256 * vectors).astype(int), range(0, 900, 40), 3, 4)
    assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_repeated_ids_count_once_and_negative_scores_have_no_partner(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.9, 0.5]), (3, 2, [2.0, 0.0]), (4, 5, [-1.0, 0.0]), (5, 5, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = hard_negatives(frame, F.col("vec_id").isin(0, 4), scale=10).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 5, 100, 100), (0, 1, 2, 2, 100, 90)]


def test_coordinate_ranges_rule_vectors_out_but_never_a_partner():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    centres /= np.sqrt((centres**2).sum(axis=1))[:, None]
    vectors = np.floor(1000 * (centres[rng.integers(0, 20, 400)] + 0.01 * rng.normal(size=(400, 16)))).astype(np.int64)
    anchors = vectors[:30]
    scores = anchors @ vectors.T
    least = np.sort(scores, axis=1)[:, -10]
    possible = Bucket(np.arange(400), np.zeros(400), vectors).candidates(anchors, least)
    assert possible[scores >= least[:, None]].all()
    assert possible.mean() < 0.2
    assert Bucket(np.arange(400), np.zeros(400), vectors).candidates(anchors, np.full(30, LOWEST)).all()
