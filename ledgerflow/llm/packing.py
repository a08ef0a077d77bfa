"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths.  So the plan is made from that small table of
counts: combinations of lengths that fill a sequence exactly come first, each
used as often as its lengths are available, and what is left is placed by
best fit.  Spark then gives every piece its place from its rank among the
pieces of its length, which no single task has to hold together.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.token_ids import slices, tokenizer_path, word_encoder
from ledgerflow.runtime import cut_lineage

CAPACITY = 2048


class LengthIndex:
    """Available pieces by length; finds one, two or three lengths that add up to a gap."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def one(self, gap: int) -> tuple[int, ...]:
        return (gap,) if self.left[gap] else ()

    def two(self, gap: int) -> tuple[int, ...]:
        """The pair with the longest first length."""
        if gap < 2:
            return ()
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (self.left[a] > 0) & (self.left[gap - a] > (a * 2 == gap))
        k = int(fits.argmax())
        return (int(a[k]), gap - int(a[k])) if fits[k] else ()

    def three(self, gap: int) -> tuple[int, ...]:
        """The first triple found with its longest length as long as possible."""
        for a in np.flatnonzero(self.left[:max(gap - 1, 0)])[::-1]:
            if 3 * a < gap:
                break
            self.left[a] -= 1
            pair = self.two(gap - int(a))
            self.left[a] += 1
            if pair:
                return (int(a), *pair)
        return ()

    def take(self, lengths: tuple[int, ...]) -> int:
        """Use a combination as often as its lengths allow; how often that was."""
        need = np.bincount(lengths)
        used = np.flatnonzero(need)
        times = int((self.left[used] // need[used]).min())
        self.left[used] -= times * need[used]
        return times


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Fillings of a sequence (the lengths in it) and how many sequences get each.

    Uses every piece of ``counts`` (length: number) exactly once.  Exact
    combinations can use up short pieces that best fit needs later, so plans
    with combinations of up to four, three, two and one length compete.
    """
    plans = (_plan(counts, capacity, most) for most in (3, 2, 1, 0))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: dict[int, int], capacity: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences exactly with a length and up to ``most`` others, then by best fit."""
    index = LengthIndex(counts, capacity)
    plan = [((capacity,), int(index.left[capacity]))] if index.left[capacity] else []
    index.left[capacity] = 0
    for find in (index.one, index.two, index.three)[:most]:
        for length in range(capacity - 1, 0, -1):
            while index.left[length]:
                index.left[length] -= 1
                rest = find(capacity - length)
                index.left[length] += 1
                if not rest:
                    break
                times = index.take((length, *rest))
                plan.append(((length, *rest), times))
    return plan + _best_fit(index.left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest sequence with room; equal ones are placed together."""
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        for gap in sorted(g for g, x in open_by_gap.items() if g >= length and x):
            each = gap // length
            while n and open_by_gap[gap]:
                filling, times = open_by_gap[gap].pop()
                full = min(times, n // each)
                if full:
                    open_by_gap[gap - each * length].append((filling + (length,) * each, full))
                    n, times = n - full * each, times - full
                if times and n:  # fewer than fill one more
                    open_by_gap[gap - n * length].append((filling + (length,) * n, 1))
                    n, times = 0, times - 1
                if times:
                    open_by_gap[gap].append((filling, times))
            if not n:
                break
        each = capacity // length
        if n // each:
            open_by_gap[capacity - each * length].append(((length,) * each, n // each))
        if n % each:
            open_by_gap[capacity - n % each * length].append(((length,) * (n % each), 1))
    return [x for group in open_by_gap.values() for x in group]


def _cut(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, part = word_encoder(path), TaskContext.get().partitionId()
    end, seen = np.array([end_id], "<u4").tobytes(), np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            rows = []
            for i, ids in enumerate(encoder.encode(texts), first):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((i, piece, at // 4, length, zlib.crc32(own), part, int(seen[length])))
                    seen[length] += 1
            row, *columns = zip(*rows)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])


def _place(batches: Iterator[pa.RecordBatch], keys: np.ndarray, first_sequence: np.ndarray,
           offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = (np.asarray(batch.column("length")) << 48) + np.asarray(batch.column("rank"))
        slot = np.searchsorted(keys, key, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(first_sequence[slot] + key - keys[slot]), pa.array(offsets[slot])],
            names=[*batch.schema.names[:5], "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0,
                   capacity: int = CAPACITY) -> DataFrame:
    """Places of all documents' pieces in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A document's ids end with ``end_id``; only
    documents longer than ``capacity`` are cut.  A null or empty text is that
    one id.  Rows that repeat a doc_id, or have none, are documents of their
    own; an empty table gives no rows; further columns are left out.
    """
    spark = docs.sparkSession
    cut = partial(_cut, path=tokenizer_path(tokenizer), end_id=end_id, capacity=capacity)
    pieces = cut_lineage(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
             "ids_crc32 long, part int, nth long"), "pieces")
    # At most one row for each task and length.
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))),
                          ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32",
                      (F.col("before") + F.col("nth")).alias("rank")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, used, sequence = [], defaultdict(int), 0
    for filling, times in plan_packing(counts, capacity):
        offset = 0
        for length in filling:
            slots.append(((length << 48) + used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    keys, first, offsets = (np.array(x, np.int64) for x in zip(*sorted(slots))) if slots else [np.zeros(0, np.int64)] * 3
    shared = spark.sparkContext.broadcast((keys, first, offsets))
    return ranked.mapInArrow(lambda batches: _place(batches, *shared.value),
                             f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                             "length long, ids_crc32 long, sequence_id long, offset long")
