"""Which words are moved to their terms, and which terms to the words."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators.terms import beside_terms, word_counts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_words_are_counted_within_their_text(spark):
    rows = spark.createDataFrame([(1, ["a", "b", "a"]), (2, [])], "i int, words array<string>")
    assert [tuple(r) for r in rows.select("i", F.explode(word_counts("words")).alias("w")).select("i", "w.*").collect()] == [(1, "a", 2), (1, "b", 1)]


def test_common_terms_come_to_the_words(spark):
    terms = spark.createDataFrame([("a", 70), ("b", 25), ("c", 4), ("d", 1)], "term string, df long")
    words = spark.createDataFrame([(i, t) for i in range(3) for t in "abcdx"], "i int, term string")
    common, others = beside_terms(words, terms, ["term"], most=4)
    assert {r.term for r in common.collect()} == {"a", "b"} and "Exchange hashpartitioning" not in plan_of(common)
    assert {r.term for r in others.collect()} == {"c", "d"}
    assert common.union(others).exceptAll(words.join(terms, "term")).isEmpty() and common.count() + others.count() == 12
