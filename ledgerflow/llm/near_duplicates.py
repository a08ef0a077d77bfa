"""Groups of documents whose word shingles are nearly the same.

Texts with equal shingle sets form one class first, so copies are never
compared.  Minima of universal hashes, cut into bands, bring classes with
similar sets together; signatures discard most chance meetings, and the full
sets decide each link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.components import connected_components
from ledgerflow.runtime import cut_lineage

# A pair at similarity 0.8 shares no band once in about 190,000 times.
BANDS, ROWS = 40, 6
_seeds = np.random.default_rng(20).integers(0, 2**32, (3, BANDS * ROWS), np.uint64)
_FACTORS, _OFFSETS = (_seeds[0] | 1).astype(np.uint32)[:, None], _seeds[1].astype(np.uint32)[:, None]
_MIX = np.uint64(0x9E3779B97F4A7C15)
SMALL = 8  # classes in a bucket that are all compared with one another
BLOCK = 512  # classes of a larger bucket, about, that a task compares with as many others
MOST_IDS = 2_000_000


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    found = (text or b"").lower().split()  # of bytes: A-Z and ASCII white space alone
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.array(list(map(xxh3_64_intdigest, found)), np.uint64)
    width = min(words, len(found))
    runs = hashes[:len(found) - width + 1].copy()
    for i in range(1, width):
        runs = runs * _MIX + hashes[i:len(found) - width + 1 + i]
    runs = (runs ^ (runs >> np.uint64(31))) * _MIX
    return np.unique(runs ^ (runs >> np.uint64(29)))


def minima(runs: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (_FACTORS * short[i:i + 1024] + _OFFSETS).min(axis=1), out=least)
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    mixed = (least.astype(np.uint64) + np.uint64(1)) * (_seeds[2] << np.uint64(31) | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    keys = mixed.reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(30))).astype(np.int64)


def _digest(runs: bytes) -> bytes:
    return hashlib.blake2b(runs, digest_size=16).digest()


def _prints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures, bands = [], [], [], []
            for text in batch.column("text"):
                runs = shingles(text.as_py(), words)
                counts.append(len(runs))
                if len(runs):
                    least = minima(runs)
                    digests.append(_digest(runs.tobytes()))
                    signatures.append(least.astype(np.uint8).tobytes())
                    bands.append(_bands(least))
                else:
                    digests.append(None), signatures.append(None), bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("copy"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "copy", "n_shingles", "digest", "signature", "bands"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(map(_digest, sets), pa.binary()), pa.array(sets, pa.binary())],
                                             names=["digest", "runs"])
    return run


def _alike(batches: Iterator[pa.RecordBatch], kind, test) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [test(np.frombuffer(a.as_py(), kind), np.frombuffer(b.as_py(), kind)) for a, b in zip(batch.column(2), batch.column(3))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compare(pairs: DataFrame, values: DataFrame, kind, test) -> DataFrame:
    """The pairs of ids whose values pass ``test``."""
    a, b = values.toDF("a", "value_a"), values.toDF("b", "value_b")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "value_a", "value_b").mapInArrow(
        lambda batches: _alike(batches, kind, test), "a long, b long")


def _least_equal(percent: int) -> int:
    """Equal minima that signatures of linked classes have, give or take five standard deviations."""
    share, n = percent / 100, BANDS * ROWS
    return int(share * n - 5 * (share * (1 - share) * n) ** 0.5)


def _labelled(members: DataFrame, found: DataFrame) -> DataFrame:
    """``key, id, component`` of classes in large buckets, as linked so far."""
    return members.join(found, F.col("id") == F.col("node"), "left").select(
        F.explode("keys").alias("key"), "id", F.coalesce("component", "id").alias("component"))


def _links_across(labelled: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` among all classes that share a bucket but no component.

    Each bucket's classes outside its largest component meet all its classes,
    block by block, and only links leave a task.
    """
    parts = labelled.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("n"), F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("most"))
    blocks, rest_blocks = (F.ceil(n / BLOCK).cast("int") for n in (F.col("n"), F.col("n") - F.col("most")))
    rows = (labelled.join(parts.where("n > most"), "key").join(signatures.join(sets, "id"), "id")
            .withColumns({"blocks": blocks, "rest_blocks": rest_blocks}))
    number = F.xxhash64("id", F.lit("block"))
    values = [F.col(c) for c in ("key", "id", "component", "signature", "runs")]
    every = rows.select(*values, F.lit(False).alias("rest"), F.pmod(number, "blocks").cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)).alias("rest_block"))
    rest = rows.where("component <> largest").select(
        *values, F.lit(True).alias("rest"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(number, "rest_blocks").cast("int").alias("rest_block"))
    least = _least_equal(percent)

    def meet(group: pa.Table) -> pa.Table:
        ids, components = (np.asarray(group.column(c)) for c in ("id", "component"))
        prints = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        sets = [np.frombuffer(r, np.uint64) for r in group.column("runs").to_pylist()]
        sizes, is_rest = np.array([len(r) for r in sets]), np.asarray(group.column("rest"))
        others, a, b = np.flatnonzero(~is_rest), [], []
        other_prints = prints[others]
        for i in np.flatnonzero(is_rest):
            near = others[((other_prints == prints[i]).sum(axis=1) >= least) & (components[others] != components[i])]
            near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
            if len(near):
                runs = np.concatenate([sets[k] for k in near])
                held = sets[i][np.minimum(np.searchsorted(sets[i], runs), sizes[i] - 1)] == runs
                both = np.add.reduceat(held, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                linked = ids[near[100 * both >= percent * (sizes[near] + sizes[i] - both)]]
                a += np.minimum(linked, ids[i]).tolist()
                b += np.maximum(linked, ids[i]).tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return every.union(rest).groupBy("key", "block", "rest_block").applyInArrow(meet, "a long, b long").distinct()


def _links(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with 100 * size of intersection >= percent * size of union."""
    least = _least_equal(percent)

    def close(a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= percent * (len(a) + len(b) - both)

    maybe = _compare(pairs, signatures, np.uint8, lambda a, b: np.count_nonzero(a == b) >= least)
    return _compare(maybe, sets, np.uint64, close)


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, without a shuffle of texts while the ids are few."""
    ids = ids.distinct()
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_IDS else ids, "doc_id", "left_semi")


def _copy() -> Column:
    """Tells apart texts under one doc_id."""
    return F.xxhash64(F.col("text").cast("binary"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked if their sets of distinct ``words``-word shingles
    share at least ``percent`` hundredths of their union.  ``component_id`` is
    the smallest doc_id that links lead to, itself included; ``kept`` marks
    one row that has that id.  Null, empty and blank texts have no shingles
    and no links.  Rows that repeat a doc_id are judged by their own texts, so
    unlike texts under one id are kept, each in a component of its own.  A row
    without doc_id has no links and is kept.

    Buckets of up to ``SMALL`` classes are compared pair by pair.  Larger ones
    are first compared with a changing choice of members, which joins most of
    a large group, and then all pairs that are still apart are compared.
    """
    return _judged(docs, words, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _judged(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with ``copy``, and ``linkable``: whether the row has a doc_id and shingles."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _copy().alias("copy"), F.col("text").cast("binary").alias("text"))
    prints = cut_lineage(texts.mapInArrow(
        _prints(words), "doc_id long, copy long, n_shingles long, digest binary, signature binary, bands array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "prints")
    full = prints.where("digest is not null and doc_id is not null")
    # A doc_id may stand in several classes, so they have numbers of their own.
    number = F.xxhash64("digest").alias("id")
    classes = full.groupBy("digest").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.min_by(F.struct("signature", "bands"), "doc_id").alias("of"))
    classes = cut_lineage(classes.select("digest", number, "first", "of.signature", "of.bands"), "classes")

    keys = classes.select(F.explode("bands").alias("key"), "id")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = cut_lineage(keys.join(shared, "key"), "buckets")
    first = classes.join(buckets.select("id").distinct(), "id").select("first.doc_id")
    sets = (_only(texts.where("doc_id is not null"), first).select("text").mapInArrow(_sets(words), "digest binary, runs binary")
            .groupBy(number).agg(F.first("runs").alias("runs")))
    sets = cut_lineage(sets, "shingles")
    signatures = classes.select("id", "signature")

    small = buckets.where(F.col("n") <= SMALL)
    near = small.alias("x").join(small.alias("y"), "key").where("x.id < y.id").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    large = buckets.where(F.col("n") > SMALL)
    hubs = large.groupBy("key").agg(F.min("id").alias("a"))
    near = near.union(large.join(hubs, "key").where("id > a").select("a", F.col("id").alias("b")))
    links = cut_lineage(_links(near.distinct(), signatures, sets, percent), "links")
    found = connected_components(links)

    # In large buckets all were compared with one class only, so those that still hold several
    # components may hide links.  Other classes take its place, a different one in each of the
    # many buckets that similar classes share, for as long as that links more than a few.
    members = cut_lineage(large.groupBy("id").agg(F.collect_list("key").alias("keys")), "members")
    few, turn = members.count() // 100, 0
    while True:
        labelled = _labelled(members, found)
        hubs = labelled.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("id", "component"), F.xxhash64("key", "id", F.lit(turn))).alias("hub")).where("low < high")
        pairs = labelled.join(hubs.select("key", "hub"), "key").where("component <> hub.component").select(
            F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))
        more = cut_lineage(_links(pairs.distinct(), signatures, sets, percent), "links")
        if more.count() <= few:
            break
        found = connected_components(found.toDF("a", "b").union(more))
        turn += 1
    # The last few are among all links that are left.
    last = cut_lineage(_links_across(labelled, signatures, sets, percent), "links")
    if not last.isEmpty():
        found = connected_components(found.toDF("a", "b").union(last))

    member = classes.select("digest", "id", "first").join(found, F.col("id") == F.col("node"), "left").select(
        "digest", "first", F.coalesce("component", "id").alias("component"))
    least = member.groupBy("component").agg(F.min("first").alias("least"))
    member = member.join(least, "component").select("digest", "least")
    linked = full.select("doc_id", "copy", "n_shingles", "row", "digest").join(member, "digest").select(
        "doc_id", "copy", "n_shingles", F.col("least.doc_id").alias("component_id"),
        (F.col("row") == F.col("least.row")).alias("kept"), F.lit(True).alias("linkable"))
    alone = prints.where("digest is null or doc_id is null").select(
        "doc_id", "copy", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), F.lit(False).alias("linkable"))
    return linked.unionByName(alone)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are near-duplicates of a kept row."""
    judged = _judged(docs, words, percent).where("linkable").groupBy("doc_id", "copy").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n"))
    changed = cut_lineage(judged.where("n > 1 or not kept").select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "kept"),
                          "left-out")
    same = (F.col("doc_id").cast("long") == F.col("_id")) & (_copy() == F.col("_copy"))
    others = docs.join(changed, same, "left_anti")
    # Of equal rows, one stays.
    repeated = docs.join(changed.where("kept").drop("kept"), same).dropDuplicates(["_id", "_copy"])
    return others.unionByName(repeated.select(docs.columns))
