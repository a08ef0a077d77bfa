"""Toxic texts, found by a small recurrent network that reads words and their characters.

Each word is the sum of a vector of its own and the mean of those of its
character groups, so inflected insults look alike.  A gated recurrent network
reads a window of words in both directions, and attention picks the words
that matter.  A text is as toxic as the worst of its overlapping windows.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.token_ids import slices
from ledgerflow.llm.worker_memory import keep_one

WINDOW, STEP = 32, 24
WIDTH, HIDDEN = 12, 10
BUCKETS = 2**14
GROUP = 4  # bytes in a character group
SAMPLE = {1: 1000, 0: 2400}  # labelled documents, about, that training uses at most
MOST_BYTES = 20_000  # in a text that training learns from; longer ones are scored like all others
EPOCHS, BATCH, RATE = 5, 128, 0.015
KNOWN_WORDS = 150_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def character_groups(word: bytes) -> list[int]:
    marked = b"^" + word.strip(b".,;:!?\"'()") + b"$"
    return [zlib.crc32(marked[i:i + GROUP]) % BUCKETS for i in range(max(1, len(marked) - GROUP + 1))]


def window_starts(n: int) -> range:
    """Overlapping windows that together cover ``n`` words."""
    return range(0, max(1, n - (WINDOW - STEP)), STEP)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _tanh(x: np.ndarray) -> np.ndarray:
    return 2 * _sigmoid(2 * x) - 1  # several times faster than numpy's own


class Network:
    """Two gated recurrent directions with attention pooling, in numpy."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.p = {"word": normal(BUCKETS, WIDTH) * 0, "chars": rng.normal(0, 0.3, (BUCKETS, WIDTH)).astype(np.float32),
                  "attend": normal(2 * HIDDEN, HIDDEN), "pick": normal(HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {"in" + d: normal(WIDTH, 3 * HIDDEN), "add" + d: np.zeros(3 * HIDDEN, np.float32),
                       "re" + d: normal(HIDDEN, 3 * HIDDEN)}

    def vectors(self, words: list[bytes]):
        """Vectors of words, and what their gradients need."""
        own = np.array([zlib.crc32(w) % BUCKETS for w in words])
        groups = [character_groups(w) for w in words]
        sizes = np.array([len(g) for g in groups])
        flat = np.array([x for g in groups for x in g])
        means = np.add.reduceat(self.p["chars"][flat], np.concatenate([[0], sizes.cumsum()[:-1]])) / sizes[:, None]
        return self.p["word"][own] + means.astype(np.float32), (own, flat, sizes)

    def _read(self, inputs: np.ndarray, there: np.ndarray, weights: np.ndarray, keep: list | None):
        """States after each step; inputs are (steps, rows, 3 * HIDDEN)."""
        state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
        for t, x in enumerate(inputs):
            past = state @ weights
            gates = _sigmoid(x[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = _tanh(x[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((state, past, stay, reset, new))
            state = np.where(there[t][:, None], new + stay * (state - new), state)
            states[t] = state
        return states

    def forward(self, inputs: dict[str, np.ndarray], there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of toxicity for windows; ``inputs`` holds each direction's (steps, rows, 3 * HIDDEN)."""
        kept = {"f": [] if keep is not None else None, "b": [] if keep is not None else None}
        read = self._read(inputs["f"], there, self.p["ref"], kept["f"])
        back = self._read(inputs["b"][::-1], there[::-1], self.p["reb"], kept["b"])[::-1]
        states = np.concatenate([read, back], axis=2)
        looks = _tanh(states @ self.p["attend"])
        weights = np.where(there, np.exp(looks @ self.p["pick"]), 0)
        weights = weights / np.maximum(weights.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", weights, states)
        if keep is not None:
            keep.update(kept=kept, states=states, looks=looks, weights=weights, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, vectors: np.ndarray, index: np.ndarray, there: np.ndarray, labels: np.ndarray, parts) -> dict:
        """Of the mean logistic loss; ``index`` picks each window's words (steps, rows) from ``vectors``."""
        p, keep = self.p, {}
        x = vectors[index]
        odds = self.forward({d: x @ p["in" + d] + p["add" + d] for d in "fb"}, there, keep)
        g = {}
        d_odds = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        g["bias"], g["out"] = d_odds.sum(keepdims=True), keep["pooled"].T @ d_odds
        d_pooled = d_odds[:, None] * p["out"]
        states, looks, weights = keep["states"], keep["looks"], keep["weights"]
        d_weights = np.einsum("nh,tnh->tn", d_pooled, states)
        d_scores = weights * (d_weights - (weights * d_weights).sum(axis=0))
        g["pick"] = np.einsum("tn,tnh->h", d_scores, looks)
        d_looks = d_scores[..., None] * p["pick"] * (1 - looks ** 2)
        g["attend"] = np.einsum("tni,tnj->ij", states, d_looks)
        d_states = weights[..., None] * d_pooled + d_looks @ p["attend"].T
        d_x = np.zeros_like(x)
        for d, own in (("f", slice(None, HIDDEN)), ("b", slice(HIDDEN, None))):
            turn = slice(None, None, 1 if d == "f" else -1)
            d_in = self._unread(keep["kept"][d], d_states[turn, :, own], there[turn], p["re" + d], g, d)[turn]
            g["in" + d], g["add" + d] = np.einsum("tni,tnj->ij", x, d_in), d_in.sum(axis=(0, 1))
            d_x += d_in @ p["in" + d].T
        by_word = np.zeros_like(vectors)
        np.add.at(by_word, index[there], d_x[there])
        own, flat, sizes = parts
        g["word"], g["chars"] = np.zeros_like(p["word"]), np.zeros_like(p["chars"])
        np.add.at(g["word"], own, by_word)
        np.add.at(g["chars"], flat, np.repeat(by_word / sizes[:, None], sizes, axis=0).astype(np.float32))
        return g

    @staticmethod
    def _unread(kept: list, d_states: np.ndarray, there: np.ndarray, weights: np.ndarray, g: dict, d: str) -> np.ndarray:
        d_in = np.zeros((*d_states.shape[:2], 3 * HIDDEN), np.float32)
        g["re" + d], d_next = np.zeros_like(weights), 0
        for t in range(len(kept) - 1, -1, -1):
            state, past, stay, reset, new = kept[t]
            total, on = d_states[t] + d_next, there[t][:, None]
            d_new = total * (1 - stay) * (1 - new ** 2)
            d_stay = total * (state - new) * stay * (1 - stay)
            d_reset = d_new * past[:, 2 * HIDDEN:] * reset * (1 - reset)
            d_in[t] = np.concatenate([d_stay, d_reset, d_new], axis=1) * on
            d_past = np.concatenate([d_stay, d_reset, d_new * reset], axis=1) * on
            g["re" + d] += state.T @ d_past
            d_next = np.where(on, total * stay, total) + d_past @ weights.T
        return d_in


def _telling_windows(texts: list[list[bytes]], labels: np.ndarray) -> list[tuple[int, int]]:
    """(text, first word) of the two windows of each text whose words lean most towards toxic labels, the first before the second."""
    seen = np.zeros((2, BUCKETS))
    groups = {w: np.array(character_groups(w), np.uint16) for w in {w for words in texts for w in words}}
    for label, words in zip(labels, texts):
        seen[int(label), list({g for w in set(words) for g in groups[w]})] += 1
    share = labels.mean()
    lean = np.log((seen[1] + 5 * share) / (seen.sum(axis=0) + 5) / share).tolist()
    of_word = {}
    for word, own in groups.items():
        own = [lean[g] for g in own]
        of_word[word] = sum(own) / len(own) + max(own)
    found = []
    for i, words in enumerate(texts):
        scores = [of_word[w] for w in words]
        best = sorted(window_starts(len(words)), key=lambda s: -max(scores[s:s + WINDOW]))
        found += [(i, best[0]), (i, best[min(1, len(best) - 1)])]
    return found


def _worst_windows(network: Network, split: list[list[bytes]]) -> list[tuple[int, int]]:
    """The two windows of each text that the network finds most toxic."""
    scored = Scorer(network).windows(split)
    found = []
    for i in range(len(split)):
        best = np.argsort(-scored[i]) * STEP
        found += [(i, int(best[0])), (i, int(best[min(1, len(best) - 1)]))]
    return found


def train(texts: list[bytes], labels: list[int]) -> Network:
    """Fit the network to labelled texts by Adam.

    Only some words make a text toxic.  So the network first learns from the
    windows whose words lean most towards toxic labels, and then, epoch by
    epoch, from those that it finds most toxic itself.
    """
    network, rng = Network(), np.random.default_rng(5)
    same: dict[bytes, bytes] = {}  # so that a word takes memory once
    kept = [([same.setdefault(w, w) for w in words_of(t)], label) for t, label in zip(texts, labels)]
    kept = [(words, label) for words, label in kept if words]
    split, marks = [w for w, _ in kept], np.array([m for _, m in kept])
    windows = _telling_windows(split, marks)
    first, second = {k: np.zeros_like(v) for k, v in network.p.items()}, {k: np.zeros_like(v) for k, v in network.p.items()}
    step = 0
    for epoch in range(EPOCHS):
        if epoch > 1:
            windows = _worst_windows(network, split)
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            chosen = [windows[i] for i in order[at:at + BATCH]]
            numbers: dict[bytes, int] = {}
            index, there = np.zeros((WINDOW, len(chosen)), np.int64), np.zeros((WINDOW, len(chosen)), bool)
            for n, (i, s) in enumerate(chosen):
                own = split[i][s:s + WINDOW]
                index[:len(own), n] = [numbers.setdefault(w, len(numbers)) for w in own]
                there[:len(own), n] = True
            vectors, parts = network.vectors(list(numbers))
            # A toxic text need not be so in its second window.
            sure = (marks[[i for i, _ in chosen]] == 0) | np.array([order[at + n] % 2 == 0 for n in range(len(chosen))])
            if not sure.any():
                continue
            grads = network.gradients(vectors, index[:, sure], there[:, sure], marks[[i for i, _ in chosen]][sure], parts)
            step += 1
            for k, v in network.p.items():
                first[k] += 0.1 * (grads[k] - first[k])
                # Rows of a table share their scale; a rare word's few gradients would count too much otherwise.
                square = (grads[k] ** 2).sum() / max(1, np.count_nonzero(grads[k])) if len(v) == BUCKETS else grads[k] ** 2
                second[k] += 0.01 * (square - second[k])
                v -= (RATE * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return network


class Scorer:
    """Scores whole texts; remembers what up to ``KNOWN_WORDS`` words feed into the network."""

    def __init__(self, network: Network):
        self.network, self.rows = network, {}
        self.inputs = np.zeros((0, 6 * HIDDEN), np.float32)

    def _feed(self, words: list[bytes]) -> np.ndarray:
        p, (vectors, _) = self.network.p, self.network.vectors(words)
        return np.concatenate([vectors @ p["in" + d] + p["add" + d] for d in "fb"], axis=1)

    def windows(self, split: list[list[bytes]]) -> list[np.ndarray]:
        """The log-odds of each text's windows; texts have words."""
        new = list({w for words in split for w in words if w not in self.rows})
        known = min(KNOWN_WORDS, len(self.rows) + len(new))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.inputs = np.concatenate([self.inputs, self._feed(new)])
        index, sizes = [], []
        for words in split:
            starts = np.array(window_starts(len(words)))
            rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            rows = np.pad(rows, (0, max(0, int(starts[-1]) + WINDOW - len(rows))))
            index.append(np.lib.stride_tricks.sliding_window_view(rows, WINDOW)[starts])
            sizes.append(np.minimum(WINDOW, len(words) - starts))
        if not index:
            return []
        rows, lengths, odds = np.concatenate(index), np.concatenate(sizes), []
        for at in range(0, len(rows), 1024):
            inputs = self.inputs[rows[at:at + 1024].T]
            there = np.arange(WINDOW)[:, None] < lengths[at:at + 1024]
            odds.append(self.network.forward({"f": inputs[..., :3 * HIDDEN], "b": inputs[..., 3 * HIDDEN:]}, there))
        for word in new[known - len(self.rows):] if len(self.rows) > known else ():
            del self.rows[word]
        self.inputs = self.inputs[:known]
        return np.split(np.concatenate(odds), np.cumsum([len(x) for x in index])[:-1])

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """A number from 0 to 1 for each text, that of its worst window; 0 without words."""
        split = [words_of(t) for t in texts]
        scores, some = np.zeros(len(texts)), [i for i, words in enumerate(split) if words]
        scores[some] = [_sigmoid(odds.max()) for odds in self.windows([split[i] for i in some])]
        return scores


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of about ``SAMPLE`` whole labelled texts of each kind, of up to ``MOST_BYTES``.

    They are picked by a hash of their ids.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    numbers = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.create_map(*(F.lit(x) for k, n in numbers.items() for x in (int(k), min(1.0, SAMPLE[k] / n)))) if numbers else F.lit(None)
    few = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * (share[F.col("toxic")] if numbers else F.lit(0)))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(
        F.coalesce(F.octet_length("text"), F.lit(0)) <= MOST_BYTES)
    # The sample is bounded, so its ids are.
    return texts.join(F.broadcast(few), "doc_id")


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, marks = [], []
    for batch in batches:
        texts += batch.column("text").to_pylist()
        marks += batch.column("toxic").to_pylist()
    model = train(texts, marks) if len(set(marks)) == 2 else float(max(marks, default=0))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])


def fit(sample: DataFrame) -> Network | float:
    """The network that one task fits to the sample, or the score of all texts if labels of one kind are missing."""
    ordered = sample.repartition(1).sortWithinPartitions("doc_id", "text")
    rows = ordered.select("text", "toxic").mapInArrow(_fit, "model binary").collect()
    return pickle.loads(rows[0]["model"]) if rows else 0.0


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from 0.5 on.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out; of
    repeated ids the worst counts).  Texts alone are scored, all of them
    whole; null, empty and blank ones have 0.  If labels of one kind are
    missing, every text has the other kind's score.  Columns of these names
    are replaced; repeated rows stay.
    """
    docs = docs.drop("score", "predicted")
    model = fit(labelled_sample(docs, labels))
    if isinstance(model, float):
        scored = docs.withColumn("score", F.lit(model))
    else:
        shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid4().hex
        at = docs.columns.index("text")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = keep_one(name, lambda: Scorer(shared.value))
            for batch in batches:
                scores = [scorer.score(part) for _, part in slices(batch.column(at).cast(pa.binary()), 500_000)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                                 names=[*batch.schema.names, "score"])

        scored = docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
