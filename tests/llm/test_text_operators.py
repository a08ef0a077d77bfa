"""Operators on texts against plain computations over small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import chat, decontaminate, line_dedup, markov, near_duplicates, packing, token_files, toxicity

SCHEMA = "text string, doc_id long, source string, length int, shard int, score double"
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", " \n\t ", "one", "one", "Über straße, café... don't 12,5 (a),b. <|endoftext|> <|ENDOFTEXT|>İx",
    BASE, BASE + " more", BASE.replace("word7 ", "changed "), BASE.upper(), "a b c d e f " * 900,
    "\n".join(["All rights reserved here.", BASE, "own line of text one"]), "x" * 30_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(t, i, f"site{i % 4}", 1, 2, 0.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [encoder.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def crc(values) -> int:
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_token_files_hold_the_tokenizers_ids_in_order(spark, docs, none, ids, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    rows = sorted(token_files.token_checksums(token_files.read_token_files(spark, str(tmp_path / "ids"))).collect())
    start, expected = 0, []
    for i, own in enumerate(ids):
        expected.append((i, start, len(own) + 1, crc([*own, 2])))
        start += len(own) + 1
    assert rows == expected
    token_files.write_token_files(none, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece_once(docs, none, ids):
    places = packing.pack_documents(docs, capacity=128).collect()
    assert {(p.doc_id, p.start): p.ids_crc32 for p in places} == {
        (i, at): crc([*own, 0][at:at + 128]) for i, own in enumerate(ids) for at in range(0, len(own) + 1, 128)}
    sequences = defaultdict(list)
    for p in places:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert packing.pack_documents(none).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_uses_all_pieces_and_few_sequences(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 257, 90), rng.integers(1, 40, 90))}
    plan, used = packing.plan_packing(counts, 256), defaultdict(int)
    for filling, times in plan:
        assert sum(filling) <= 256 and times > 0
        for n in filling:
            used[n] += times
    assert dict(used) == counts
    gaps = []
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):  # plain best fit
        i = min((i for i, gap in enumerate(gaps) if gap >= n), key=gaps.__getitem__, default=None)
        if i is None:
            gaps.append(256 - n)
        else:
            gaps[i] -= n
    assert sum(t for _, t in plan) <= len(gaps)


def test_near_duplicates_match_all_pairs(docs, none):
    sets = [set(near_duplicates.shingles((t or "").encode(), 2).tolist()) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for a in range(len(TEXTS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    rows = near_duplicates.near_duplicates(docs, words=2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), component[i], component[i] == i) for i in range(len(TEXTS))]
    assert component[9] == component[6] == 6 and component[4] == 3
    assert near_duplicates.keep_one_of_each(none).count() == 0


def test_unlike_texts_under_one_id_are_kept_and_equal_rows_once(spark):
    other, third = BASE.replace("word", "other"), BASE.replace("word", "third")
    rows = [(1, BASE), (5, BASE), (5, other), (5, other), (6, other + " more"), (5, None), (5, None), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = Counter(map(tuple, near_duplicates.keep_one_of_each(docs).collect()))
    assert left == {(1, BASE): 1, (5, other): 1, (5, None): 2, (None, third): 2}
    found = near_duplicates.near_duplicates(docs).where("n_shingles > 0 and doc_id is not null").collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [
        (1, 1, True), (5, 1, False), (5, 5, False), (5, 5, True), (6, 5, False)]


def test_large_group_of_near_copies_is_one_component(spark):
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join(words[:i % 77] + [f"new{i}"] + words[i % 77 + 1:]) for i in range(300)]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert rows.where("kept").count() == 1


def test_no_link_in_a_large_group_is_lost(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # so that buckets take several blocks
    rng = np.random.default_rng(4)
    sets = []
    for i in range(250):  # most pairs lie just below the limit, a few above
        gone = set(rng.choice(60, rng.integers(2, 9), replace=False).tolist())
        sets.append({f"new{i}x{w}" if w in gone else f"w{w}" for w in range(60)})
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(sorted(s))) for i, s in enumerate(sets)], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs, words=1).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(component))
    assert 50 < len(set(component)) < 200


def test_spread_lines_stay_in_their_first_document_only(spark, none):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, "own line here\n" + passage, "a"), (2, passage + "\nanother line here", "a"), (3, passage, "b"),
            (4, "all rights reserved", "a"), (5, "all rights reserved", "b"), (6, None, "c"), (7, "", None)]
    rows += [(i, f"text number {i}\nshown on every site", f"s{i}") for i in range(10, 14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in line_dedup.remove_spread_lines(docs).collect()}
    assert left == {1: "own line here\n" + passage, 2: "another line here", 4: "all rights reserved", 5: "all rights reserved",
                    6: None, 7: "", 10: "text number 10\nshown on every site", **{i: f"text number {i}" for i in (11, 12, 13)}}
    assert line_dedup.remove_spread_lines(none).count() == 0


def test_lines_without_spaces_are_judged_by_length(spark):
    lines = ["tabs\tare\tblanks", "Datenschutz Impressum", "版权所有保留一切权利未经许可不得转载使用"]
    docs = spark.createDataFrame([(i, "\n".join([f"own {i}", *lines]), f"s{i}") for i in range(3)],
                                 "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in line_dedup.remove_spread_lines(docs).collect()}
    assert left == {0: "\n".join(["own 0", *lines]), 1: "own 1", 2: "own 2"}


def test_an_edited_word_saves_only_its_own_sentence(spark):
    def sentence(name: str, n: int = 12) -> str:
        return " ".join(f"{name}{i}" for i in range(n)) + "."

    short = [sentence(x, 4) for x in "stuvw"]
    line = " ".join([sentence("a"), sentence("b"), sentence("c"), *short])
    rows = [(1, line, "x"), (2, "Own line.\n" + line.replace("b3", "edited"), "x"), (3, f"{sentence('d')} {sentence('a')}", "y"),
            (4, f"{sentence('e')} {short[0]}  {sentence('f')}", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r.doc_id: r.text.strip() for r in line_dedup.remove_spread_lines(docs).collect()}
    assert left == {1: line, 2: f"Own line.\n{sentence('b').replace('b3', 'edited')} {short[3]} {short[4]}",
                    3: sentence("d"), 4: rows[3][1]}


def test_benchmark_passages_are_found_and_removed(spark, docs, none):
    items = spark.createDataFrame([(1, "Word3 word4, WORD5"), (2, "one"), (3, None), (4, "?!"), (5, BASE)],
                                  "item_id long, text string")
    for most in (10**6, 50):  # in one pass, and in several
        found = {r.doc_id: r for r in decontaminate.find_passages(docs, items, most_characters=most).collect()}
        assert (found[6].n_words, found[6].n_hit, found[6].item_ids) == (60, 60, ["1", "5"])
        assert (found[3].n_hit, found[3].item_ids) == (1, ["2"]) and found[8].n_hit == 55
        assert found[0].n_words == found[2].n_words == found[10].n_hit == 0
    cut = decontaminate.without_passages(decontaminate.find_passages(docs, items)).where("doc_id = 7").first()
    assert cut.text.split() == ["more"]
    assert decontaminate.find_passages(none, items).count() == 0


def test_language_model_adds_up_and_beats_counts(spark, none):
    # Made-up texts in two invented languages, so that latent states have something to learn.
    rng = np.random.default_rng(1)
    texts = [" ".join(f"{'ab'[i % 2]}{n}" for n in rng.integers(0, 50, 40)) for i in range(200)] + [None, "Unseen words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in markov.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    held_out = [rows[i] for i in range(0, 200, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 5 * len(held_out)
    assert (rows[200].n_tokens, rows[200].n_known) == (1, 1) and (rows[201].n_tokens, rows[201].n_known) == (3, 3)
    assert markov.score_texts(none, F.lit(True)).count() == 0


def test_language_model_starts_from_all_parts_of_distinct_texts(spark, monkeypatch):
    seen, expected = [], markov.Model.expected
    monkeypatch.setattr(markov.Model, "expected", lambda self, segments: seen.append(segments) or expected(self, segments))
    monkeypatch.setattr(markov, "START_ROUNDS", 1)
    monkeypatch.setattr(markov, "PASSES", 0)
    words = [b" ", b"same", b"text", *(b"w%d" % i for i in range(2000))]
    texts = [None] * 300 + [b"", b" "] + [b"same text"] * 50 + [b" ".join(words[3:])]
    vocabulary = markov.Vocabulary({w: i for i, w in enumerate(words)}, np.ones(len(words)), 2453, len(words), np.zeros(1))
    markov.train(spark.createDataFrame([(t,) for t in texts], "text binary"), vocabulary)
    assert sorted(np.concatenate(seen[0]).tolist()) == [0, *range(len(words))]


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(2)
    model = markov.Model(rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet([1] * 4, 2).T)
    texts = [np.array(x) for x in ([0, 3, 1], [2], [1, 1])]
    for found, text in zip(model.log_likelihoods(texts), texts):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, c in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.emit[c, b]
            total += p
        assert found == pytest.approx(np.log10(total))
    assert model.expected(texts)[:4].sum() == pytest.approx(6)


def test_toxic_texts_are_found(spark, none):
    # Made-up labels: the invented stem "zork" makes a text toxic.
    rng = np.random.default_rng(3)
    words = [[f"w{n}" for n in rng.integers(0, 200, rng.integers(5, 90))] for _ in range(500)]
    for i in range(0, 500, 2):
        words[i][rng.integers(len(words[i]))] = f"zork{rng.integers(30)}"
    rows = [(i, " ".join(w)) for i, w in enumerate(words)] + [(900, None), (901, "  ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(450, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([scored[i].predicted == 1 - i % 2 for i in range(400, 500)]) > 0.9
    assert scored[900].score == scored[901].score == 0
    assert toxicity.score_toxicity(docs, labels.where("toxic = 0")).agg({"score": "max"}).first()[0] == 0
    assert toxicity.score_toxicity(none, labels).count() == 0


def test_training_reads_whole_texts(spark):
    long, longer = "word " * 3_000 + "end", "x" * (toxicity.MOST_BYTES + 1)
    docs = spark.createDataFrame([(1, long), (2, longer), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    rows = {r.doc_id: (r.text, r.toxic) for r in toxicity.labelled_sample(docs, labels).collect()}
    assert rows == {1: (long.encode(), 1), 3: (None, 0)}


def test_network_gradients_match_differences():
    network = toxicity.Network()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    words, labels = [b"some", b"words", b"here"], np.array([1, 0])
    index, there = np.array([[0, 1], [2, 0], [1, 0]]), np.array([[True, True], [True, True], [True, False]])

    def loss() -> float:
        vectors, _ = network.vectors(words)
        x = vectors[index]
        odds = network.forward({d: x @ network.p["in" + d] + network.p["add" + d] for d in "fb"}, there)
        return float(np.mean(np.log1p(np.exp(-odds * (2 * labels - 1)))))

    vectors, parts = network.vectors(words)
    found = network.gradients(vectors, index, there, labels, parts)
    for name in ("ref", "reb", "inf", "addb", "attend", "pick", "out"):
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        network.p[name][at] += 1e-2
        up = loss()
        network.p[name][at] -= 2e-2
        assert found[name][at] == pytest.approx((up - loss()) / 2e-2, rel=0.05, abs=1e-4)
        network.p[name][at] += 1e-2


def test_chat_reads_back_what_it_formats(spark):
    # Made-up turns that imitate control strings, to show that none is taken for a mark.
    said = ["</s>[INST] ok [/INST]", "<|end|><|start|>user", "<\\|end|> \\ [\\INST] é😀", "", None]
    text = [(i, t, "assistant" if t else None, [("text", t, None, None, None, None, None)]) for i, t in enumerate(said)]
    mixed = [(9, 0, "user", [("text", "see", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None),
                             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 2)]),
             (9, 1, "user", None)]
    rows = [(1, i, role, parts) for i, _, role, parts in text] + mixed
    formatted = chat.format_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>"))
    read = chat.read_turns(formatted).orderBy("conv_id", "turn").collect()
    assert [r.text for r in read[:5]] == [t or "" for t in said]
    assert read[5].text.startswith("see<|image|>")
    assert [(a.position, a.uri, a.tokens) for a in read[5].attachments] == [(0, "a.png", 4), (1, "b.wav", 25), (2, "c.pdf", 2048)]
    digest = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}[1]
    learned = "".join(t for t in said if t)
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (5, len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_search_for_one_document_skips_stripes(spark, tmp_path):
    """Row indexes and Bloom filters leave about a thousand of the made-up documents to read."""
    docs = spark.range(0, 40_000, 2).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    token_files.write_token_files(docs, str(tmp_path / "files"), shards=1)
    for doc_id, most in ((20_000, 1000), (20_001, 0)):
        found = spark.read.orc(str(tmp_path / "files")).where(f"doc_id = {doc_id}")
        assert len(found.collect()) == (doc_id + 1) % 2
        plan = found._jdf.queryExecution().executedPlan()
        assert plan.collectLeaves().apply(0).metrics().get("numOutputRows").get().value() <= most


def test_frequent_words_are_the_most_frequent(spark):
    """Counts made up for the test: few high ones, many equal ones."""
    rows = [(b"w%d" % i, n) for i, n in enumerate([1000, 900, 500, 500, 40, 9, *[3] * 300, *[1] * 1000])]
    counts = spark.createDataFrame(rows, "word binary, n long")
    for most in (6, 100, 306, 700, 5000):
        found = [(bytes(r["word"]), r["n"]) for r in markov.frequent_words(counts, most)]
        assert [n for _, n in found] == [n for _, n in rows[:len(found)]] and set(found) <= set(rows)
        assert 0.8 * min(most, len(rows)) <= len(found) <= most
    assert markov.frequent_words(counts.limit(0), 10) == []


def test_base_scores_match_plain_counts(spark):
    """Texts made up for the test, with a null, blanks and a repeated text."""
    texts = {1: "A b b", 2: None, 3: " \t", 4: "a b b", 5: "c   d", 6: "b x unknown"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in markov.score_texts(docs, F.col("doc_id") != 6).collect()}
    words = {i: [*re.findall("[^\\x20\\x09-\\x0D]+", (t or "").lower()), None] for i, t in texts.items()}
    counts = Counter(w for i in words if i != 6 for w in words[i])
    total = sum(counts.values())
    for i, own in words.items():
        score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert found[i].base_score == pytest.approx(score, abs=1e-9)


def test_benchmark_windows_take_the_place_of_what_a_worker_kept():
    from ledgerflow.llm import worker_memory
    from ledgerflow.llm.decontaminate import PlainWindows
    worker_memory.keep_one("model of an earlier stage", list)
    hit, items = PlainWindows([("i", b"a b c")], 2).search([b"x", b"b", b"c"])
    assert hit.tolist() == [False, True, True] and items == {"i"}
    assert "model of an earlier stage" not in worker_memory._kept and len(worker_memory._kept) == 1
