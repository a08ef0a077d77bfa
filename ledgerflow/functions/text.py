"""Journal-text normalisation and tokens, as native column expressions.

Cleaning: null -> ''; lower case (Unicode rules); every character that is
not a Unicode letter, Unicode digit or underscore becomes a space; words that
equal a seasonal word are removed; runs of spaces collapse to one; the ends
are trimmed.  Cleaning is idempotent, so cleaning already-cleaned text is a
no-op.  Tokens are the words of at least two characters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import col_

# Month abbreviations removed from journal text by default: they mark the
# posting period, not the nature of the expense.
DEFAULT_SEASONAL_WORDS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

NON_WORD = r"[^\p{L}\p{N}_]"


def seasonal_words(text: str | Iterable[str] | None) -> list[str]:
    """Comma text (or list) -> trimmed, lower-cased, non-empty words."""
    if text is None:
        return []
    items = text.split(",") if isinstance(text, str) else list(text)
    out: list[str] = []
    for w in items:
        w = w.strip().lower()
        if w and w not in out:
            out.append(w)
    return out


def words(c: str | Column, seasonal: Iterable[str] | Column = ()) -> Column:
    """Array of the words of the cleaned text (seasonal words removed).

    ``seasonal`` may be an array column, so that each row has its own.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(col_(c), F.lit(""))), NON_WORD, " ")
    parts = F.split(spaced, " ")
    stop = seasonal if isinstance(seasonal, Column) else F.array(*[F.lit(w) for w in seasonal])
    if isinstance(seasonal, Column) or list(seasonal):
        return F.filter(parts, lambda x: (x != "") & ~F.array_contains(stop, x))
    return F.filter(parts, lambda x: x != "")


def clean_text(c: str | Column, seasonal: Iterable[str] | Column = ()) -> Column:
    """Cleaned text: the words joined by single spaces."""
    return F.array_join(words(c, seasonal), " ")


def tokens(c: str | Column, seasonal: Iterable[str] = ()) -> Column:
    """Words of two or more characters (repeats kept, in text order)."""
    return F.filter(words(c, seasonal), lambda x: F.length(x) >= 2)
