"""Find benchmark passages inside training documents.

The benchmark's word windows form a hash set that every task gets; tasks look
up the windows of whole documents in it, so a match is a match of the words
themselves.  The set is limited in size: a larger benchmark is searched in
several blocks, one pass over the documents for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.worker_memory import keep_one

WINDOW = 13
# Digits, letters (A-Z in lower case) and all characters beyond ASCII make up words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("hit_words", T.BinaryType()), T.StructField("item_ids", T.ArrayType(T.StringType()))])


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class WindowSet:
    """Word windows of benchmark items; words are numbered, and windows are keyed by those numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.by_length: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = normal_words(text)
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint32)
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                self.by_length[length][ids[i:i + length].tobytes()].add(item)
        self.by_length = {n: dict(x) for n, x in self.by_length.items()}

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurring window, and the items of those windows."""
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint32, len(words))
        hit, items = np.zeros(len(words), bool), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for length, windows in self.by_length.items():
            # Only windows of benchmark words alone can match.
            for i in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist():
                found = windows.get(ids[i:i + length].tobytes())
                if found:
                    hit[i:i + length] = True
                    items |= found
        return hit, items


def _search(batches: Iterator[pa.RecordBatch], windows, text_column: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        before = (zip(batch.column("hit_words").to_pylist(), batch.column("item_ids").to_pylist())
                  if "hit_words" in batch.schema.names else repeat((None, [])))
        for text, (bits, known) in zip(batch.column(text_column).cast(pa.binary()), before):
            words = normal_words(text.as_py())
            hit, items = windows.value.search(words)
            if bits:
                hit |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(words)).astype(bool)
            rows.append((len(words), int(hit.sum()), np.packbits(hit).tobytes() if hit.any() else None,
                         sorted(items | set(known))))
        kept = [i for i, n in enumerate(batch.schema.names) if n not in FOUND.names]
        found = zip(*rows) if rows else [[]] * 4
        types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *map(pa.array, found, types)],
                                         names=[*(batch.schema.names[i] for i in kept), *FOUND.names])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  most_characters: int = 4_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_words`` and ``item_ids``.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  ``n_hit`` counts the document's words inside any occurrence
    of a window; ``hit_words`` marks them, one bit per word (null: none);
    ``item_ids`` names the items found, sorted as text.  Null texts have no
    words; items without words match nothing; an item without id is named
    ``null``.  Columns of ``docs`` with these names are replaced.  Each pass
    looks for items of about ``most_characters`` characters.
    """
    docs = docs.drop(*FOUND.names)
    items = benchmark.where(F.length("text") > 0).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // most_characters
    found = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = docs.sparkSession.sparkContext.broadcast(
            PlainWindows([(r["item"], bytes(r["text"])) for r in part.distinct().collect()], window))
        schema = T.StructType([*docs.schema.fields, *FOUND.fields])
        found = found.mapInArrow(_searcher(windows, docs.columns.index("text")), schema)
    return found


class PlainWindows:
    """The items as sent to the tasks; each worker builds its set of windows once, in place of what it kept before."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items, self.window, self.name = items, window, uuid4().hex

    def search(self, words: list[bytes]):
        return keep_one(self.name, lambda: WindowSet(self.items, self.window)).search(words)


def _searcher(windows, text_column: int):
    return lambda batches: _search(batches, windows, text_column)


def contaminated(share: int = 20) -> F.Column:
    """True where at least one word in ``share`` was found in the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def without_passages(found: DataFrame) -> DataFrame:
    """Take the words that ``find_passages`` marked out of the texts; the rest of a text stays as it was."""
    import re
    word = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

    def cut(text: bytes | None, bits: bytes | None) -> str | None:
        if text is None or bits is None:
            return None if text is None else text.decode("utf-8", "replace")
        hit = np.unpackbits(np.frombuffer(bits, np.uint8))
        number = iter(range(len(hit)))
        return word.sub(lambda m: b"" if hit[next(number)] else m[0], text).decode("utf-8", "replace")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("text")
            texts = map(cut, batch.column(at).cast(pa.binary()).to_pylist(), batch.column("hit_words").to_pylist())
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return found.mapInArrow(clean, found.schema)
