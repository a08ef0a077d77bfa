"""Exact search for the vectors with the highest inner products, block by block.

Vectors lie in blocks of neighbouring ids.  For each query, the largest and
smallest values of a block in every dimension bound the scores within it.
Blocks are scored in the order of their bounds until no other can hold one
of the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.runtime import cut_lineage

BLOCK, SHARD, QUERIES = 64, 4096, 256
_PACKED = "first long, n int, width int, ids binary, vectors binary"


def _pack(most: int):
    """Rows of up to ``most`` vectors, padded with zeros to one width."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                vectors = part.column("vector").to_pylist()
                matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
                for row, vector in zip(matrix, vectors):
                    row[:len(vector)] = vector
                ids = np.asarray(part.column("vec_id").cast(pa.int64()))
                yield pa.RecordBatch.from_pylist([{
                    "first": int(ids[0]), "n": len(ids), "width": matrix.shape[1], "ids": ids.tobytes(),
                    "vectors": matrix.tobytes()}], schema=pa.schema([
                        ("first", pa.int64()), ("n", pa.int32()), ("width", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))
    return run


def _product(queries: np.ndarray, vectors: np.ndarray, formula: str) -> np.ndarray:
    """Integer products; by floating point where every sum is exact in it, as that is faster."""
    largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (queries, vectors)]
    if largest[0] * largest[1] * max(queries.shape[-1], 1) < 2**53:
        return np.einsum(formula, queries.astype(float), vectors.astype(float), optimize=True).astype(np.int64)
    return np.einsum(formula, queries, vectors)


def best_in_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(query_id, vec_id, score) of each query's ``k`` best among ``vectors``, the smaller id first among equals."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    blocks = -(-len(ids) // BLOCK)
    spare = blocks * BLOCK - len(ids)
    filled = np.concatenate([vectors, np.repeat(vectors[-1:], spare, axis=0)]).reshape(blocks, BLOCK, width)
    block_ids = np.concatenate([ids, np.full(spare, -1)]).reshape(blocks, BLOCK)
    real = np.arange(blocks * BLOCK).reshape(blocks, BLOCK) < len(ids)
    bounds = (_product(np.maximum(queries, 0), filled.max(axis=1), "qd,bd->qb")
              + _product(np.minimum(queries, 0), filled.min(axis=1), "qd,bd->qb"))
    order = np.argsort(-bounds, axis=1, kind="stable")
    lowest = np.iinfo(np.int64).min
    best_scores = np.full((len(queries), k), lowest)
    best_ids = np.zeros((len(queries), k), np.int64)
    found = np.zeros((len(queries), k), bool)
    active = np.arange(len(queries))
    for step in range(blocks):
        block = order[active, step]
        # A block that only equals the worst of the best may hold a smaller id.
        going = ~found[active, -1] | (bounds[active, block] >= best_scores[active, -1])
        active, block = active[going], block[going]
        if not len(active):
            break
        scores = _product(queries[active], filled[block], "qd,qnd->qn")
        usable = real[block] & (block_ids[block] != query_ids[active][:, None])
        scores = np.concatenate([best_scores[active], np.where(usable, scores, lowest)], axis=1)
        own_ids = np.concatenate([best_ids[active], block_ids[block]], axis=1)
        usable = np.concatenate([found[active], usable], axis=1)
        top = np.lexsort((own_ids, -scores, ~usable), axis=1)[:, :k]
        best_scores[active], best_ids[active], found[active] = (
            np.take_along_axis(x, top, axis=1) for x in (scores, own_ids, usable))
    row, column = np.nonzero(found)
    return query_ids[row], best_ids[row, column], best_scores[row, column]


def _search(k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = lambda ids, vectors, n, width: (np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(n, width))
        for frame in frames:
            for q, v in zip(frame[["q_ids", "q_vectors", "q_n", "q_width"]].itertuples(index=False),
                            frame[["ids", "vectors", "n", "width"]].itertuples(index=False)):
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), best_in_shard(*unpack(*q), *unpack(*v), k))))
    return run


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors for each row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components become
    ``floor(scale * x)``, so scores are integers and ties are exact; they go
    to the smaller vec_id.  Rows without id, without a vector, or with a null
    or non-finite component take no part.  Shorter vectors count as padded
    with zeros.  Of rows that repeat a vec_id, the one with the smallest
    vector counts.  Products must fit in 64 bits.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                     is_query.alias("is_query"))
             .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")))
    whole = cut_lineage(whole, "vectors")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = whole.repartitionByRange(parts, "vec_id").sortWithinPartitions("vec_id")
    shards = cut_lineage(ordered.select("vec_id", "vector").mapInArrow(_pack(SHARD), _PACKED), "shards")
    queries = ordered.where("is_query").select("vec_id", "vector").mapInArrow(_pack(QUERIES), _PACKED)
    # Every block of queries meets every shard once; both hold thousands of vectors in a row.
    firsts = shards.select("first")
    asked = queries.select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "n", "width"))).crossJoin(firsts)
    found = asked.join(shards, "first").repartition(parts).mapInPandas(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
