"""Token ids in ORC files: stripes of run-length encoded integers, ordered by document id.

ORC keeps integers run-length encoded, splits files into stripes that tasks
read in parallel, and stores row indexes and Bloom filters on ``doc_id``, so
a search for some documents skips all other stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.token_ids import slices, tokenizer_path, word_encoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 * 2**20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, shard, start = word_encoder(path), TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            packed = [ids + end for ids in encoder.encode(texts)]
            lengths = np.array([len(p) // 4 for p in packed], np.int64)
            cuts = np.concatenate([[0], lengths.cumsum()])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(texts)),
                pa.array(np.full(len(texts), shard, np.int32)),
                pa.array(start + cuts[:-1]),
                pa.array(lengths),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4"))),
            ], names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])
            start += int(cuts[-1])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2,
                      shards: int | None = None) -> None:
    """Encode every whole text and write ``doc_id, shard, shard_start, n_tokens, ids`` in ascending doc_id order.

    ``shard`` numbers the files in that order; ``shard_start`` counts the ids
    before a document within its file.  Each document's ids end with
    ``end_id``.  A null or empty text has that id alone; a null doc_id comes
    first; rows that repeat a doc_id each stay, side by side; an empty table
    gives no rows.  Further columns are left out.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The texts are dealt out, not their ids: finding the ranges then reads only doc_id.
    ordered = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
               .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shard int, shard_start long, n_tokens long, ids array<int>"
    (ordered.mapInArrow(partial(_encode, path=tokenizer_path(tokenizer), end_id=end_id), schema)
     .write.options(**ORC_OPTIONS).orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The written rows with ``start``, the number of ids of all documents before each one."""
    rows = spark.read.schema("doc_id long, shard int, shard_start long, n_tokens long, ids array<int>").orc(folder)
    # One row for each file that was written; the ids themselves are not read for it.
    ends = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(starts), "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values = np.asarray(ids.values).astype("<u4", copy=False)
        cuts = np.asarray(ids.offsets)
        crc = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(cuts).astype(np.int64)),
             pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Length and unsigned crc32 of each document's ids, to compare files with their source."""
    return tokens.select("doc_id", "start", "ids").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
