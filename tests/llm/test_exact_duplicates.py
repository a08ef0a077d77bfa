"""Groups of the same texts against a plain grouping."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.llm import exact_duplicates
from ledgerflow.llm.exact_duplicates import Trie, same_texts


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    found = []
    for text, members in groups.items():
        keep = min(members)[1]
        found += [(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for _, i in members]
    return sorted(found)


def test_copies_in_many_tasks_have_one_owner(spark):
    texts = ["same text", "same  text", "same text ", "sametext!", "Same text", None, "", " \n", "é à", "éà", "é à", "x" * 200_000, "x" * 199_999 + "y"]
    rows = [(i, texts[i % len(texts)] if i % 3 else "spread over all tasks") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("as it was")).repartition(7)
    assert sorted(map(tuple, same_texts(frame).collect())) == plain_groups(rows)
    assert same_texts(frame.limit(0)).count() == 0


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (None, "a  b"), (None, "c"), (2, "ab")]
    found = same_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.group_size, r.kept, r.doc_id or 0, r.keep_id or 0) for r in found) == [
        (1, True, 0, 0), (1, True, 1, 1), (4, False, 1, 0), (4, False, 1, 0), (4, False, 2, 0), (4, True, 0, 0)]


def test_texts_shed_early_still_meet(spark, monkeypatch):
    rows = [(i, f"{i % 50} text number {i % 50}") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    trie = Trie()
    for _, text in rows[:50]:
        trie.find(text.encode()).owner = text
    early = list(trie.shed(trie.size // 2))
    late = list(trie.shed(0))
    assert early and late and sorted(x[1] for x in early + late) == sorted(text for _, text in rows[:50])
    assert all(text.decode() == owner for text, owner in early + late)
    monkeypatch.setattr(exact_duplicates, "MOST_BYTES", 100)
    assert sorted(map(tuple, same_texts(frame).collect())) == plain_groups(rows)


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_tries_count_like_dictionaries(texts):
    trie, counts = Trie(), defaultdict(int)
    for text in texts:
        counts[text] += 1
        node = trie.find(text)
        node.owner = (node.owner or 0) + 1
    assert dict(trie.shed(0)) == counts and trie.size == 0
