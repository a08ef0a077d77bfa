"""A hidden Markov language model of words, trained on a whole corpus.

Frequent words have classes of their own; the others share classes by their
endings, and within one a word is as likely as its count in the corpus says.
Latent states emit classes.  Each pass of Baum-Welch training lets the tasks
compute expected counts, which Spark adds up; the scaled forward recursion
then gives the exact likelihood of any text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.token_ids import slices
from ledgerflow.runtime import cut_lineage

STATES = 8
OWN_CLASS = 2**15  # most frequent words with a class of their own
LISTED = 2**17  # most words that every task knows, the most frequent ones; the counts of others are joined
ENDINGS = 2048  # classes of the other words
SEGMENT = 256  # tokens that training looks at together
START_SEGMENTS = 3000  # distinct segments, about, from which training starts
START_ROUNDS, PASSES = 20, 2
END = b" "  # never a word
SMOOTH = 0.1


def tokens(text: bytes | None) -> list[bytes]:
    """Words in lower case (A-Z) between ASCII white space, then the end of the text."""
    return [*(text or b"").lower().split(), END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            counts.update(tokens(text.as_py()))
            if len(counts) > 400_000:
                yield flush()
                counts.clear()
    yield flush()


def ending_class(word: bytes) -> int:
    return OWN_CLASS + zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """The listed words, their counts and classes, and the totals of the corpus."""

    rows: dict[bytes, int]
    counts: np.ndarray
    n_tokens: int
    n_words: int
    class_logs: np.ndarray  # for each class, log10 of the divisor of a count in it; 0 for single words

    def classes(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The row of each word (-1: not listed) and its class."""
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        classes = rows.copy()
        for i in np.flatnonzero((rows < 0) | (rows >= OWN_CLASS)).tolist():
            classes[i] = ending_class(words[i])
        return rows, classes


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # classes x states

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of each sequence's probability, all moving forward together."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        flat, begin = np.concatenate([texts[i] for i in order]), np.concatenate([[0], lengths.cumsum()[:-1]])
        logs, state = np.zeros(len(texts)), None
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        for t, n in enumerate(running.tolist()):
            state = (self.start if state is None else state[:n] @ self.move) * self.emit[flat[begin[:n] + t]]
            total = state.sum(axis=1)
            logs[:n] += np.log10(total)
            state /= total[:, None]
        found = np.empty(len(texts))
        found[order] = logs
        return found

    def expected(self, segments: list[np.ndarray]) -> np.ndarray:
        """Expected counts: a row per class, then one per state it moves from, then the starts."""
        segments = sorted(segments, key=len, reverse=True)
        lengths = np.array([len(s) for s in segments])
        flat, begin = np.concatenate(segments), np.concatenate([[0], lengths.cumsum()[:-1]])
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left").tolist()
        forward, scales, state = [], [], None
        for t, n in enumerate(running):
            state = (self.start if t == 0 else state[:n] @ self.move) * self.emit[flat[begin[:n] + t]]
            scales.append(state.sum(axis=1, keepdims=True))
            state = state / scales[-1]
            forward.append(state)
        moves, shares = np.zeros_like(self.move), np.empty((len(flat), len(self.start)))
        after = np.ones((0, len(self.start)))
        for t in range(len(running) - 1, -1, -1):
            n, m = running[t], len(after)
            back = np.ones((n, len(self.start)))
            if m:
                ahead = after * self.emit[flat[begin[:m] + t + 1]] / scales[t + 1]
                back[:m] = ahead @ self.move.T
                moves += self.move * (forward[t][:m].T @ ahead)
            shares[begin[:n] + t] = forward[t] * back
            after = back
        classes = len(self.emit)
        emitted = np.stack([np.bincount(flat, shares[:, k], classes) for k in range(len(self.start))], axis=1)
        return np.concatenate([emitted, moves, shares[begin].sum(axis=0, keepdims=True)])

    @staticmethod
    def fitted(counts: np.ndarray, states: int) -> Model:
        emitted, moves, start = counts[:-states - 1], counts[-states - 1:-1] + SMOOTH, counts[-1] + SMOOTH
        overall = emitted.sum(axis=1, keepdims=True) + SMOOTH
        emitted = emitted + states * overall / overall.sum() * 10  # no state rules a class out
        return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))


def _segments(vocabulary: Vocabulary, texts: list[bytes | None]) -> list[np.ndarray]:
    classes = [vocabulary.classes(tokens(t))[1] for t in texts]
    return [c[i:i + SEGMENT] for c in classes for i in range(0, len(c), SEGMENT)]


def _expect(shared) -> Iterator[pa.RecordBatch]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        total = None
        for batch in batches:
            for _, texts in slices(batch.column("text"), 1_000_000):
                counts = model.expected(_segments(vocabulary, texts))
                total = counts if total is None else total + counts
        if total is not None:
            rows = np.flatnonzero(total.sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.astype(np.int32)), *(pa.array(total[rows, k]) for k in range(total.shape[1]))],
                names=["row", *(f"s{k}" for k in range(total.shape[1]))])
    return run


def frequent_words(counts: DataFrame, most: int) -> list[Row]:
    """Up to ``most`` rows of ``word, n``, those with the highest counts, in this order.

    Counts of words per level of frequency tell which levels fit, so the
    driver receives these words alone.  Words of one level are taken in
    parts by their hash, so a level that is too large isn't left out whole.
    """
    level = F.struct(F.floor(F.log2("n") * 8).alias("of_count"), F.pmod(F.xxhash64("word"), F.lit(64)).alias("part"))
    room, last = most, None
    for found, n in counts.groupBy(level.alias("level")).agg(F.count("*")).orderBy(F.desc("level")).collect():
        if n > room:
            break
        room, last = room - n, found
    if last is None:
        return []
    kept = counts.where(level >= F.struct(F.lit(last["of_count"]).alias("of_count"), F.lit(last["part"]).alias("part")))
    return sorted(kept.collect(), key=lambda r: (-r["n"], r["word"]))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals, class totals and the most frequent words of ``word, n``."""
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    listed = frequent_words(counts, LISTED)
    words = [bytes(r["word"]) for r in listed]
    own = set(words[:OWN_CLASS])

    def class_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((ENDINGS, 2), np.int64)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                if word not in own:
                    found[ending_class(word) - OWN_CLASS] += n, 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENDINGS)), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                         names=["class", "n", "words"])

    sums = counts.mapInArrow(class_totals, "class long, n long, words long").groupBy("class").agg(F.sum("n"), F.sum("words"))
    logs = np.zeros(OWN_CLASS + ENDINGS)
    logs[OWN_CLASS:] = math.log10(SMOOTH)
    for number, n, distinct in sums.collect():
        logs[OWN_CLASS + number] = math.log10(n + SMOOTH * (distinct + 1))
    return Vocabulary({w: i for i, w in enumerate(words)}, np.array([r["n"] for r in listed], float),
                      totals[0] or 0, totals[1], logs)


def _picked(shared, rate: float):
    """Classes of the segments whose words have a hash in the lowest ``rate`` of all; texts without words have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, classes = [], []
            for text in batch.column("text"):
                words = tokens(text.as_py())
                for i in range(0, len(words), SEGMENT) if len(words) > 1 else ():
                    segment = words[i:i + SEGMENT]
                    key = xxh3_64_intdigest(b" ".join(segment))
                    if key < rate * 2**64:
                        keys.append(key - 2**63)
                        classes.append(shared.value.classes(segment)[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(classes, pa.list_(pa.int64()))],
                                             names=["key", "classes"])
    return run


def start_segments(docs: DataFrame, vocabulary: Vocabulary) -> list[np.ndarray]:
    """About ``START_SEGMENTS`` of all distinct segments, from any part of a text; all if there are fewer."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rate = START_SEGMENTS / max(vocabulary.n_tokens / SEGMENT + docs.count() / 2, 1)
    while True:
        found = (docs.mapInArrow(_picked(shared, rate), "key long, classes array<long>")
                 .groupBy("key").agg(F.first("classes").alias("classes")).collect())
        if rate >= 1 or 2 * len(found) >= START_SEGMENTS:
            return [np.array(r["classes"]) for r in sorted(found, key=lambda r: r["key"])]
        # Many segments are copies, or many texts have no words.
        rate *= min(16, START_SEGMENTS / (len(found) + 1))


def train(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """Baum-Welch over all ``docs``; ``start_segments`` only give the start."""
    spark = docs.sparkSession
    segments = start_segments(docs, vocabulary) or [np.zeros(1, np.int64)]
    rng = np.random.default_rng(7)
    size = OWN_CLASS + ENDINGS
    # Each text first belongs to one state at random, which soon becomes a language or a topic.
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.05 / STATES) + 0.95 * np.eye(STATES),
                  rng.dirichlet(np.full(STATES, 2.0), size) / size)
    for _ in range(START_ROUNDS):
        model = Model.fitted(model.expected(segments), STATES)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast((vocabulary, model))
        sums = (docs.mapInArrow(_expect(shared), "row int, " + ", ".join(f"{x} double" for x in names))
                .groupBy("row").agg(*(F.sum(x) for x in names)).collect())
        counts = np.zeros((size + STATES + 1, STATES))
        for row, *values in sums:
            counts[row] = values
        model = Model.fitted(counts, STATES)
    return model


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        divisor = math.log10(vocabulary.n_tokens + SMOOTH * (vocabulary.n_words + 1))
        logs = np.log10(vocabulary.counts + SMOOTH)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, texts in slices(batch.column("text"), 2_000_000):
                rows, sequences = [], []
                for i, text in enumerate(texts, first):
                    words = tokens(text)
                    listed, classes = vocabulary.classes(words)
                    sequences.append(classes)
                    known = listed[listed >= 0]
                    shared_class = known[known >= OWN_CLASS]
                    # A single word of a class is certain in it; the counts of words not listed come by a join.
                    within = logs[shared_class].sum() - vocabulary.class_logs[classes].sum()
                    # A text's own row has a key that is no word, so such rows spread over all tasks.
                    rows.append((i, b" %d %d" % (i, zlib.crc32(text or b"")), 0, len(words), len(known),
                                 logs[known].sum() - divisor * len(words), within))
                    others = Counter(words[j] for j in np.flatnonzero(listed < 0).tolist())
                    rows.extend((i, word, n, 0, 0, 0.0, 0.0) for word, n in others.items())
                likely = iter(model.log_likelihoods(sequences))
                at, *columns = zip(*rows)
                columns[-1] = [x + next(likely) if n else x for x, n in zip(columns[-1], columns[2])]
                types = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at)), *map(pa.array, columns, types)],
                    names=["doc_id", "word", "times", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each document.

    The model learns from the rows where ``training`` holds.  ``score`` is
    log10 of the probability of the whole text under the hidden Markov model,
    ``base_score`` that under smoothed word counts alone.  Null, empty and
    blank texts are an end without words.  Rows that share a doc_id, or lack
    one, count as one document: their figures add up.  Without training rows
    every word is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), training.alias("training"))
    learned = texts.where("training").select("text")
    counts = cut_lineage(learned.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    vocabulary = read_vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocabulary, train(learned, vocabulary)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = texts.select("doc_id", "text").mapInArrow(
        _score(shared), f"doc_id {kind}, word binary, times long, n_tokens long, n_known long, base_score double, score double")
    joined = parts.join(counts, "word", "left")
    log = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)
    return joined.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + log).alias("base_score"), F.sum(F.col("score") + log).alias("score"))
