"""Hard negatives: vectors of another label that score nearly as high with an anchor as one of its own label.

Vectors lie in buckets of similar length, whose coordinates are also kept as
sorted lists.  The score that a partner needs at least bounds its angle to
the anchor, and so the range of each of its coordinates.  Vectors within the
ranges of the anchor's largest coordinates are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.runtime import cut_lineage

BUCKET, SHARD, BLOCK = 512, 2048, 256  # vectors in a bucket, vectors in a row of the shards table, requests in a row
FOCUS = 8  # coordinates of an anchor that select candidates
LOWEST, HIGHEST = -2**62, 2**62
VECTOR = ["vec_id", "label"]
REQUEST = ["vec_id", "label", "positive_id", "low", "high"]


class Bucket:
    """Vectors of similar length, with sorted lists of each coordinate's share of their length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        shares, self.longest = _shares(vectors)
        self.order = np.argsort(shares, axis=0)
        self.sorted = np.take_along_axis(shares, self.order, axis=0)

    def candidates(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Whether each vector (column) can score ``least`` or more with each anchor (row)."""
        shares, _ = _shares(anchors)
        lengths = np.sqrt((anchors.astype(float) ** 2).sum(axis=1))
        cosine = np.where(least > 0, least / np.maximum(lengths * self.longest, 1e-300), -1)
        within = cosine <= 1 + 1e-9
        possible = np.repeat(within[:, None], len(self.ids), axis=1)
        angle = np.arccos(np.clip(cosine, -1, 1)) + 1e-6
        focus = np.argsort(-np.abs(shares), axis=1)[:, :FOCUS]
        for coordinate in np.unique(focus):
            asked = np.flatnonzero((focus == coordinate).any(axis=1) & within & (cosine > -1))
            own = np.arccos(np.clip(shares[asked, coordinate], -1, 1))
            values = self.sorted[:, coordinate]
            first = np.searchsorted(values, np.cos(np.minimum(own + angle[asked], np.pi)) - 1e-9)
            end = np.searchsorted(values, np.cos(np.maximum(own - angle[asked], 0)) + 1e-9, side="right")
            for row, a, b in zip(asked, first, end):
                possible[row, self.order[:a, coordinate]] = False
                possible[row, self.order[b:, coordinate]] = False
        return possible


def _shares(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Vectors of length 1 (or 0) with the same directions, and the greatest length."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths.max(initial=0)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of rows; in floating point, which is faster, where no sum can lose a digit."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def best_in_shard(ids, labels, low, high, anchors, buckets: list[Bucket], k: int, same: bool):
    """(request, vec_id, score) of the ``k`` best vectors between ``low`` and ``high`` for each request.

    They have the anchor's own label or, unless ``same``, another.
    """
    request, found, scores = (np.zeros(0, np.int64) for _ in range(3))
    least = low.copy()
    for bucket in buckets:
        usable = ((bucket.labels == labels[:, None]) == same) & (bucket.ids != ids[:, None])
        rows = np.flatnonzero(usable.any(axis=1))
        usable = usable[rows] & bucket.candidates(anchors[rows], least[rows])
        columns = np.flatnonzero(usable.any(axis=0))
        products = exact_products(anchors[rows], bucket.vectors[columns])
        # One that only equals the last of the best may have a smaller id.
        row, column = np.nonzero(usable[:, columns] & (products >= least[rows, None]) & (products <= high[rows, None]))
        request = np.concatenate([request, rows[row]])
        found = np.concatenate([found, bucket.ids[columns[column]]])
        scores = np.concatenate([scores, products[row, column]])
        order = np.lexsort((found, -scores, request))
        place = np.arange(len(order)) - np.searchsorted(request[order], request[order])
        request, found, scores = (x[order[place < k]] for x in (request, found, scores))
        last = np.flatnonzero(place[place < k] == k - 1)
        least[request[last]] = np.maximum(low[request[last]], scores[last])
    return request, found, scores


def _pack(fields: list[str], most: int, width: int):
    """Rows of up to ``most`` vectors, padded with zeros to one width, and of their whole-number fields."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                matrix = np.zeros((part.num_rows, width), np.int64)
                for row, vector in zip(matrix, part.column("vector").to_pylist()):
                    row[:len(vector)] = vector
                numbers = np.array([part.column(f).to_numpy(zero_copy_only=False) for f in fields], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([numbers.tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())],
                                                 names=["numbers", "vectors"])
    return run


def _search(k: int, same: bool, width: int):
    def unpack(fields: list[str], numbers: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(numbers.as_py(), np.int64).reshape(len(fields), -1),
                np.frombuffer(vectors.as_py(), np.int64).reshape(-1, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, buckets = None, []
        for batch in batches:
            for shard, numbers, vectors, asked, anchors in zip(*batch.columns):
                if shard.as_py() != key:
                    (ids, labels), matrix = unpack(VECTOR, numbers, vectors)
                    key = shard.as_py()
                    buckets = [Bucket(ids[i:i + BUCKET], labels[i:i + BUCKET], matrix[i:i + BUCKET]) for i in range(0, len(ids), BUCKET)]
                (anchor, label, positive, low, high), rows = unpack(REQUEST, asked, anchors)
                request, found, scores = best_in_shard(anchor, label, low, high, rows, buckets, k, same)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (anchor[request], positive[request], high[request], found, scores))),
                                                 names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _best(requests: DataFrame, shards: DataFrame, k: int, same: bool, width: int) -> DataFrame:
    """The ``k`` best vectors of each request, ranked.

    Requests and shards are dealt to the rows and columns of a square, so
    each is copied along one side only and every request meets every shard in one task.
    """
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = ceil(parts ** 0.5)
    blocks = requests.mapInArrow(_pack(REQUEST, BLOCK, width), "numbers binary, vectors binary").toDF("asked", "anchors")
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    down = blocks.withColumn("across", F.pmod(F.xxhash64("asked"), F.lit(side)).cast("int")).withColumn("down", every)
    across = shards.withColumn("down", F.pmod("shard", F.lit(side)).cast("int")).withColumn("across", every)
    cells = [x.repartition(parts, "down", "across") for x in (across, down)]
    found = (cells[0].join(cells[1], ["down", "across"]).select("shard", "numbers", "vectors", "asked", "anchors")
             .mapInArrow(_search(k, same, width), "anchor_id long, positive_id long, positive_score long, vec_id long, score long"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each row that ``is_anchor`` picks.

    An anchor's positives are the ``positives`` best other vectors of its
    label.  For each, the ``negatives`` best vectors of other labels are
    returned that score at most as high as the positive, and at least
    ``least_percent`` of that.  A positive with a negative score has none.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``.
    Components become ``floor(scale * x)``, so scores are exact; equal ones
    are ordered by vec_id.  Rows without id, label or vector, or with a null or
    non-finite component, take no part.  Shorter vectors count as padded with
    zeros.  Of rows that repeat a vec_id, the one with the smallest label, then
    vector, counts.  Scores must fit in 62 bits.  An empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
             .select("vec_id", F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
                     F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
             .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("kept"), F.max("is_anchor").alias("is_anchor"))
             .select("vec_id", "kept.*", "is_anchor"))
    whole = cut_lineage(whole, "vectors")
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    order = ["label", F.desc("length"), "vec_id"]
    shards = (whole.withColumn("length", length).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_pack(VECTOR, SHARD, width), "numbers binary, vectors binary"))
    shards = cut_lineage(shards.withColumn("shard", F.monotonically_increasing_id()), "shards")

    anchors = whole.where("is_anchor")
    own = _best(anchors.select("vec_id", "label", F.lit(0).alias("positive_id"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"), "vector"),
                shards, positives, True, width)
    least = F.expr(f"({least_percent} * score + 99) div 100")
    asked = (own.where("score >= 0").select(F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), least.alias("low"),
                                            F.col("score").alias("high")).join(anchors, "vec_id").select(*REQUEST, "vector"))
    return _best(cut_lineage(asked, "positives"), shards, negatives, False, width).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
