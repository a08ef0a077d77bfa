"""Removal of spread lines against plain counts, with lines on so many sites that sketches decide."""

from __future__ import annotations

import random
from collections import defaultdict

from ledgerflow.llm.line_dedup import count_words, judged_lines, remove_spread_lines, repeated_lines, sentences, spread_lines, without_lines


def test_sketches_and_exact_counts_agree_with_plain_counts(spark):
    rng = random.Random(3)
    # Line i stands on i sites, and on some of them in several documents.
    lines = {f"menu entry number {i}": i for i in range(1, 90, 4)}
    rows = [(f"{line}\nown {rng.random()}", f"site{s}", "x") for line, n in lines.items() for s in range(n) for _ in range(rng.choice([1, 1, 3]))]
    rng.shuffle(rows)
    rows = [(i, *row) for i, row in enumerate(rows)] + [(None, "menu entry number 85", "other", "x"), (9999, None, None, None), (9998, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string").repartition(5)
    repeated = repeated_lines(docs, 40, 10, 3)
    spread = {r.line: r.spread for r in spread_lines(repeated).collect()}
    wanted = {next(iter(judged_lines(line, 10, 3))) for line, n in lines.items() if n >= 40}
    assert set(spread) == wanted

    first = defaultdict(lambda: 10**9)
    for doc_id, text, *_ in rows[:-3]:
        first[text.split("\n")[0]] = min(first[text.split("\n")[0]], doc_id)
    expected = []
    for doc_id, text, *rest in rows:
        line, _, own = (text or "").partition("\n")
        gone = doc_id is not None and lines.get(line, 0) >= 40 and first[line] != doc_id
        expected.append((doc_id, own if gone else text, *rest))
    assert sorted(map(tuple, remove_spread_lines(docs, sites=40).collect()), key=str) == sorted(expected, key=str)


def test_sentences_put_together_are_the_line():
    line = "One. Two!  Three? 四。五！ a.b end."
    assert "".join(x for x, _ in sentences(line, 3)) == line
    assert [x for x, _ in sentences(line, 3)] == ["One. ", "Two! ", " Three? ", "四。", "五！", " a.b end."]
    assert without_lines(line, set(), 3) == line and count_words("") == 0
