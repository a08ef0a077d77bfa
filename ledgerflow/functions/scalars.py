"""Scalar column expressions: amounts, codes, blanks, positions.

Everything here is a composition of built-in functions, so it compiles into
whole-stage generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Nothing else (no commas, words,
# 'nan' or 'inf').
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True when null or empty after removing surrounding white space."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def parse_amount(c: str | Column, precision: int = 18) -> Column:
    """Text amount -> decimal(precision, 2), rounded half up; else null.

    The text is trimmed and must be a plain decimal number with optional
    exponent (``12e3`` is 12000.00).  It is read exactly as decimal(38,18)
    before rounding, so no binary floating point is involved.
    """
    t = strip_ws(c)
    exact = t.try_cast("decimal(38,18)")
    rounded = F.round(exact, 2).try_cast(f"decimal({precision},2)")
    return F.when(t.rlike(DECIMAL_TEXT), rounded)


def from_position(c: str | Column, pos: int) -> Column:
    """Text from 1-based character ``pos`` on ('' when shorter, null stays null)."""
    return F.substring(col_(c), pos, 1 << 30)


def drop_dot_zero(c: str | Column) -> Column:
    """Remove every occurrence of '.0'."""
    return F.replace(col_(c), F.lit(".0"), F.lit(""))


def truncated_number(c: str | Column) -> Column:
    """Value of a finite decimal text truncated toward zero, as a double.

    Exact decimal arithmetic when the value fits decimal(38,10); larger finite
    values fall back to double (only their magnitude matters to callers).
    Null for anything that is not a decimal number.
    """
    t = strip_ws(c)
    dec = t.try_cast("decimal(38,10)")
    dec_trunc = (dec - (dec % 1)).try_cast("double")
    dbl = t.try_cast("double")
    dbl_trunc = dbl - (dbl % 1)
    finite = dbl.isNotNull() & ~F.isnan(dbl) & (F.abs(dbl) != float("inf"))
    return F.when(t.rlike(DECIMAL_TEXT),
                  F.when(dec.isNotNull(), dec_trunc).when(finite, dbl_trunc))


def strip_leading_zeros(c: str | Column) -> Column:
    """Digit text without leading zeros ('000' -> '0')."""
    stripped = F.regexp_replace(col_(c), r"^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def comma_list(c: str | Column, lower: bool = False) -> Column:
    """Comma-separated text -> array of trimmed, non-empty elements."""
    parts = F.transform(F.split(F.coalesce(col_(c), F.lit("")), ","), lambda x: strip_ws(x))
    if lower:
        parts = F.transform(parts, lambda x: F.lower(x))
    return F.filter(parts, lambda x: x != "")
