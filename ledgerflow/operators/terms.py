"""Words beside the terms of a vocabulary: common terms come to the texts, other words go to their terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that are sent to all tasks, at most, if each is a short row.
COMMON_TERMS = 2**14


def word_counts(words: str) -> Column:
    """The distinct words of an array column, each with its number there: array<struct<term, tf>>."""
    return F.transform(F.array_distinct(words), lambda w: F.struct(
        w.alias("term"), (F.size(words) - F.size(F.array_remove(words, w))).alias("tf")))


def beside_terms(counts: DataFrame, terms: DataFrame, keys: Sequence[str], most: int = COMMON_TERMS) -> tuple[DataFrame, DataFrame]:
    """``counts`` (keys, ...) joined with ``terms`` (keys, df, ...), in two parts: of common terms, and of all others.

    Vocabularies grow with the data, but most words of most texts are common
    terms.  A term is common if it makes up 1 / ``most`` of all document
    frequencies or more, so there are never more than ``most``.
    Rows of the first part stay where they are; only the others are shuffled.
    """
    least = (terms.agg(F.sum("df")).first()[0] or 0) / most
    common = F.broadcast(terms.where(F.col("df") >= least))
    others = counts.join(common, list(keys), "left_anti")
    return counts.join(common, list(keys)), others.join(terms.where(F.col("df") < least).hint("shuffle_hash"), list(keys))
