"""Comparison of sources against plain counts of all words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerflow.llm import source_divergence
from ledgerflow.llm.source_divergence import compare_sources

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_comparison(rows, least_docs, terms):
    in_docs, counts, in_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [[x or "" for x in row] for row in rows]:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words), in_lang[lang].update(words), in_docs[lang].update(set(words))
    found = []
    for lang in in_lang:
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]

        def shares(n):
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}
        of = {source: shares(n) for (other, source), n in counts.items() if other == lang}
        whole = shares(in_lang[lang])
        for source, own in of.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), item) for item, other in of.items() if item != source]
            more = [(own[t] - whole[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, values, most in ("pair", pairs, None), ("term", more, terms):
                ordered = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:most]
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return sorted(found)


def test_shares_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "MOST_COUNTS", 50)
    rng = random.Random(4)
    words = ["the", "The", "Éa", "éa", "x1y", "naïve", "日本", "-", "the x", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "Z", "é", None, "hot", "hot", "hot"]),
             " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(40)))) for _ in range(500)]
    # A language without frequent words, and a source without any.
    rows += [("de", "a", "einmal"), ("de", "b", None), ("en", "silent", None), ("en", "silent", ""), ("en", "hot", "the " * 30_000)]
    frame = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("n", F.lit("as it was"))
    found = compare_sources(frame, least_docs=12, terms=4)
    assert sorted(map(tuple, found.collect())) == plain_comparison(rows, 12, 4)
    assert compare_sources(frame.limit(0)).count() == 0
