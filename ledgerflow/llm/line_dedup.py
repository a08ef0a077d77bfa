"""Remove lines that spread over many sites, such as licences, menus and copied passages.

Texts are split once into hashes of their lines and sentences.  How far one
has spread is estimated by HyperLogLog sketches, which merge by aggregation;
those near the limit are counted exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerflow.runtime import cut_lineage

SKETCH_BITS = 10
# Estimates within this share of the limit are replaced by exact counts: over five standard errors.
NEAR = 0.25
SENTENCE_END = re.compile(r"[.!?]\s|[。！？]")


def line_key(line: str) -> int:
    """Hash of a line in lower case, without outer blanks."""
    return xxh3_64_intdigest(line.strip(" ").lower().encode()) - 2**63


def count_words(line: str) -> int:
    """Words between white space; six characters count as one at least, for scripts without spaces."""
    return max(len(line.split()), len(line.strip(" ")) // 6)


def sentences(line: str, passage_words: int) -> list[tuple[str, str]]:
    """(text, unit) of each sentence of a line; the texts put together are the line.

    A sentence is judged by its unit: itself, or with the next two if it is
    too short to be more than a chance repeat.
    """
    cuts = [0, *(m.end() for m in SENTENCE_END.finditer(line)), len(line)]
    texts = [line[a:b] for a, b in zip(cuts, cuts[1:])]
    return [(x, x if count_words(x) >= passage_words else "".join(texts[i:i + 3])) for i, x in enumerate(texts)]


def judged_lines(text: str, passage_words: int, least_words: int) -> dict[int, bool]:
    """Key of each line of a text, and of each sentence of longer lines, that may go; true if it can be a passage."""
    found = {}
    for line in text.split("\n"):
        n = count_words(line)
        if n >= least_words:
            found[line_key(line)] = n >= passage_words
        if n > passage_words:
            found.update((line_key(unit), True) for _, unit in sentences(line, passage_words) if count_words(unit) >= passage_words)
    return found


def without_lines(text: str, remove: set[int], passage_words: int) -> str:
    """``text`` without the lines and sentences in ``remove``."""
    left = []
    for line in text.split("\n"):
        if line_key(line) in remove:
            continue
        if count_words(line) > passage_words:
            line = "".join(x for x, unit in sentences(line, passage_words) if line_key(unit) not in remove)
            if not line.strip(" "):
                continue
        left.append(line)
    return "\n".join(left)


def _text(value: pa.Scalar) -> str:
    return (value.as_py() or b"").decode("utf-8", "replace")


def _split(passage_words: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, keys, passages = [], [], []
                for i, text in enumerate(part.column("text")):
                    found = judged_lines(_text(text), passage_words, least_words)
                    rows += [i] * len(found)
                    keys += found
                    passages += found.values()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(passages, pa.bool_()), *(part.column(c).take(pa.array(rows, pa.int32())) for c in ("doc_id", "source"))],
                    names=["line", "passage", "doc_id", "source"])
    return run


def _rewrite(passage_words: int, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, remove = batch.columns
            texts, keep = columns[text_at].cast(pa.binary()).to_pylist(), []
            for i, lines in enumerate(remove):
                if lines.is_valid:
                    texts[i] = without_lines((texts[i] or b"").decode("utf-8", "replace"), set(lines.as_py()), passage_words).encode()
                keep.append(not lines.is_valid or texts[i].strip(b" ") != b"")
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(pa.array(keep, pa.bool_()))
    return run


def repeated_lines(docs: DataFrame, sites: int, passage_words: int, least_words: int) -> DataFrame:
    """``line, limit, first_doc, doc_id, place`` for each document that holds a line which stands in several places."""
    source = F.col("source").cast("string").alias("source")
    held = cut_lineage(docs.select("doc_id", source, F.col("text").cast("binary").alias("text")).mapInArrow(
        _split(passage_words, least_words), f"line long, passage boolean, doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string"), "lines")
    held = held.withColumn("place", F.xxhash64(F.coalesce(F.when(F.col("passage"), F.col("doc_id").cast("string")).otherwise(F.col("source")), F.lit(""))))
    # Nearly all lines stand in one place; a cheap exact test leaves them out of the sketches.
    several = held.groupBy("line").agg(
        F.min("place").alias("low"), F.max("place").alias("high"), F.min("doc_id").alias("first_doc"),
        F.when(F.max("passage"), 2).otherwise(sites).alias("limit")).where("low < high").drop("low", "high")
    return cut_lineage(held.select("line", "doc_id", "place").join(several, "line"), "repeated-lines")


def spread_lines(repeated: DataFrame) -> DataFrame:
    """``line, spread`` for each of the repeated lines that stands in at least ``limit`` places."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("place", F.lit(SKETCH_BITS)))
    sketched = cut_lineage(repeated.groupBy("line", "limit").agg(estimate.alias("spread")), "sketched-lines")
    near = F.abs(F.col("spread") - F.col("limit")) <= F.greatest(F.lit(1), NEAR * F.col("limit"))
    # Written before it is counted, so that Spark can split the join where one line has very many rows.
    unsure = cut_lineage(repeated.select("line", "limit", "place").join(sketched.where(near).select("line"), "line", "left_semi"), "unsure-lines")
    exact = unsure.distinct().groupBy("line", "limit").agg(F.count("*").alias("spread"))
    return sketched.where(~near).unionByName(exact).where("spread >= limit").select("line", "spread")


def remove_spread_lines(docs: DataFrame, sites: int = 3, passage_words: int = 10, least_words: int = 3) -> DataFrame:
    """``docs`` without lines and sentences that have spread too far, except in the document where each stands first.

    A line of ``least_words`` words or more has spread too far if it stands on
    at least ``sites`` sites (column ``source``; null is a site of its own).
    One of ``passage_words`` or more is not repeated by chance: it goes as
    soon as two documents hold it, on one site or several.  Sentences of
    longer lines are judged as passages only, short ones together with the next two.

    The document where a line stays is the one with the smallest doc_id.
    Documents left without text go; those that had none before stay, as does
    everything else.  Columns stay as they are.  Rows without doc_id keep
    their lines; rows that repeat a doc_id lose the same ones.
    """
    repeated = repeated_lines(docs, sites, passage_words, least_words)
    remove = (repeated.join(spread_lines(repeated), "line").where("doc_id <> first_doc")
              .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_remove")))  # of one document each
    joined = docs.join(remove, F.col("doc_id") == F.col("_doc"), "left").select(*(docs[c] for c in docs.columns), "_remove")
    return joined.mapInArrow(_rewrite(passage_words, docs.columns.index("text")), docs.schema)
