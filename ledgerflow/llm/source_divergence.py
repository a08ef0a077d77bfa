"""How the sources of a corpus differ in their words, within each language.

Sources are compared by smoothed word shares.  Two sources differ in few
words more than their totals explain, so only words that occur are visited:
each word is a row of the sources that use it, rows with a common beginning
share the nodes of a prefix tree, and each node corrects the comparison with
its ancestors once for all words below it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.runtime import cut_lineage

SCALE, SMOOTHING = 1_000_000_000, 5
MOST_COUNTS = 400_000  # that a task gathers before it passes them on
# Letters A-Z in lower case; other ASCII characters part words, all others belong to them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, n_docs``, summed over what the task has read since it last passed counts on."""
    found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, docs) in found.items():
            terms = list(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()),
                 pa.array(words.values(), pa.int64()), pa.array([docs[t] for t in terms], pa.int64())],
                names=["lang", "source", "term", "n", "n_docs"])
        found.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            terms = (text.as_py() or b"").translate(LETTERS).split()
            words, docs = found[lang.as_py(), source.as_py()]
            size -= len(words)
            words.update(terms)
            docs.update(set(terms))
            size += len(words)
            if size > MOST_COUNTS:
                yield from gathered()
                size = 0
    yield from gathered()


def _tree(batch: pa.RecordBatch):
    """The prefix tree over ordered rows: ``source, share, zero, n, parent`` by entry, and the entries that are nodes.

    A node is numbered by the entry that made it, and ``n`` counts the words
    below it.  Where a row begins like the row before, it shares its nodes.
    """
    entries = batch.column("entries")
    offsets = np.asarray(entries.offsets).astype(np.int64)
    flat = entries.values
    source, share, zero = (np.asarray(flat.field(c)) for c in ("source_no", "share", "zero"))
    start, length, n = offsets[:-1], np.diff(offsets), np.asarray(batch.column("n_terms"))
    node, parent = np.full(len(start), -1), np.full(len(source), -1)
    multiplicity = np.zeros(len(source), np.int64)
    same = np.zeros(len(start), bool)  # as the row before, so far
    same[1:] = True
    for level in range(length.max(initial=0)):
        rows = np.flatnonzero(length > level)
        at = start[rows] + level
        before = np.where(length[rows - 1] > level, start[rows - 1] + level, at)
        same[rows] &= (length[rows - 1] > level) & (source[at] == source[before]) & (share[at] == share[before])
        new = ~same[rows]
        parent[at[new]] = node[rows[new]]
        node[rows] = np.maximum.accumulate(np.where(new, at, -1))
        np.add.at(multiplicity, node[rows], n[rows])
    return source, share, zero, multiplicity, parent, np.flatnonzero(multiplicity)


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, a, b, correction``: what words that occur add to the comparison of the sources a < b by their zero shares alone."""
    for whole in batches:
        langs = whole.column("lang").to_pylist()
        cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
        for first, end in zip(cuts, cuts[1:]):
            if first == end:
                continue
            batch = whole.slice(first, end - first)
            zeros = np.array(batch.column("zeros")[0].as_py(), np.int64)
            source, share, zero, n, parent, nodes = _tree(batch)
            total = np.zeros((len(zeros), len(zeros)), np.int64)
            # A word that only one of two sources uses: the other's share is its zero share.
            for s in np.unique(source[nodes]):
                mine = nodes[source[nodes] == s]
                mine = mine[np.argsort(share[mine])]
                below_n, below_sum = (np.concatenate([[0], x.cumsum()]) for x in (n[mine], n[mine] * share[mine]))
                at = np.searchsorted(share[mine], zeros)
                apart = below_sum[-1] - 2 * below_sum[at] + zeros * (2 * below_n[at] - below_n[-1])
                total[s] += apart - below_n[-1] * np.abs(zeros[s] - zeros)
            # A word that both use: once for each node and ancestor.
            nodes, above = nodes[parent[nodes] >= 0], parent[nodes][parent[nodes] >= 0]
            while len(nodes):
                a, b, zero_a, zero_b = share[nodes], share[above], zero[nodes], zero[above]
                np.add.at(total, (source[nodes], source[above]),
                          n[nodes] * (np.abs(a - b) - np.abs(a - zero_b) - np.abs(b - zero_a) + np.abs(zero_a - zero_b)))
                above = parent[above]
                nodes, above = nodes[above >= 0], above[above >= 0]
            total += total.T
            a, b = np.nonzero(np.triu(total, 1))
            yield pa.RecordBatch.from_arrays([pa.array([langs[first]] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                              pa.array(total[a, b])], names=["lang", "a", "b", "correction"])


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a word in units of 1 / ``SCALE``, exact for counts of any size."""
    up = (n + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", up, F.greatest(total + SMOOTHING * n_terms, F.lit(1)).cast("decimal(28,0)")) + 1


def compare_sources(docs: DataFrame, least_docs: int = 30, terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Part ``pair`` holds every other source of the language with the sum, over
    all words, of how far their shares lie apart.  Part ``term`` holds the
    ``terms`` words that the source uses more than the language as a whole,
    with how much more.  Values are in units of 1 / ``SCALE``; the highest has
    rank 1, and equal ones are ordered by item.

    A language's words are those in at least ``least_docs`` of its documents.
    Null text, lang and source count as empty, and the empty source is one
    like any other.  Each row counts, repeated ones too.  Sources without words are
    compared by smoothing alone.  Further columns are left out; an empty table
    gives no rows.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.col("text").cast("binary").alias("text"))
    counted = (named.mapInArrow(_count_words, "lang string, source string, term binary, n long, n_docs long")
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    word = Window.partitionBy("lang", "term")  # holds one row for each source at most
    counts = cut_lineage(
        counted.withColumn("in_docs", F.sum("n_docs").over(word)).withColumn("lang_n", F.sum("n").over(word))
        .where(F.col("in_docs") >= least_docs).select("lang", "source", F.col("term").cast("string").alias("term"), "n", "lang_n"), "word-counts")

    n_terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
               .fillna(0, ["total", "n_terms", "lang_total"])
               # Small sources come first in rows, as their low counts repeat most.
               .withColumn("source_no", F.row_number().over(Window.partitionBy("lang").orderBy("total", "source")) - 1)
               .withColumn("zero", _share(F.lit(0), F.col("total"), F.col("n_terms"))))
    sources = cut_lineage(sources, "sources")

    shares = counts.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("n_terms")))
    more = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    typical = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).where("value > 0")

    rows = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source_no", "share", "zero"))).alias("entries"))
            .groupBy("lang", "entries").agg(F.count("*").alias("n_terms")))
    zeros = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source_no", "zero")))["zero"].alias("zeros"))
    corrections = (cut_lineage(rows.join(zeros, "lang"), "word-rows")
                   .repartitionByRange("lang", "entries").sortWithinPartitions("lang", "entries")
                   .mapInArrow(_corrections, "lang string, a int, b int, correction long")
                   .groupBy("lang", "a", "b").agg(F.sum("correction").alias("correction")))
    one, other = (sources.select("lang", F.col("source_no").alias(x), F.col("source").alias(f"source_{x}"), F.col("zero").alias(f"zero_{x}"),
                                 F.col("n_terms").alias(f"terms_{x}")) for x in ("a", "b"))
    apart = (one.join(other, "lang").where("a < b").join(corrections, ["lang", "a", "b"], "left").withColumn(
        "value", F.when(F.col("terms_a") > 0, F.col("terms_a") * F.abs(F.col("zero_a") - F.col("zero_b"))).otherwise(0)
        + F.coalesce("correction", F.lit(0))))
    pairs = apart.select("lang", F.explode(F.array(*(F.struct(F.col(f"source_{x}").alias("source"), F.col(f"source_{y}").alias("item"))
                                                     for x, y in ("ab", "ba")))).alias("pair"), "value")
    pairs = pairs.select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", place).unionByName(typical.select("*", place).where(F.col("rank") <= terms))
