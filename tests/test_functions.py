"""Column functions: amounts, unit codes, text cleaning."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import comma_list, parse_amount, strip_leading_zeros
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS, clean_text, seasonal_words, tokens
from ledgerflow.operators.rules import oper_unit_split


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_amount(spark):
    values = ["12e3", " 15.00 ", "1,234.50", "N/A", "nan", "inf", "", "  ", None, "1.005", "-.5", "+3.", "--",
              "0", "\t-7.25\n", "1e400", "EUR 10.00"]
    got = one_col(spark, values, parse_amount)
    assert got == [Decimal("12000.00"), Decimal("15.00"), None, None, None, None, None, None, None,
                   Decimal("1.01"), Decimal("-0.50"), Decimal("3.00"), None, Decimal("0.00"), Decimal("-7.25"),
                   None, None]


@pytest.mark.parametrize("code,expected", [
    ("800", "Group"), ("800.0", "Group"), ("12e2", "Group"), ("784", "Group"), ("786", "Group"), ("789", "Group"),
    ("783", "Country"), ("948", "Country"), ("948.5", "Country"), ("-900", "Country"), ("178#", "Country"),
    ("800d", "Country"), ("inf", "Country"), ("nan", "Country"), ("", "Country"), (" 801 ", "Group"),
    ("1e300", "Group"), ("799.99", "Country"), ("785", "Country"),
])
def test_oper_unit_split_codes(spark, code, expected):
    assert one_col(spark, ["U0000" + code], oper_unit_split) == [expected]


def test_oper_unit_split_short_and_null(spark):
    assert one_col(spark, ["U00", None, "U0000"], oper_unit_split) == ["Country"] * 3


def test_clean_text_rules(spark):
    words = seasonal_words(DEFAULT_SEASONAL_WORDS)
    values = [None, "  Hotel  JAN  Zürich!! ", "café_bar--x", "ÉTÉ été", "a b cd", "Q1/Q2 dec31 Dec"]
    got = one_col(spark, values, lambda c: clean_text(c, words))
    assert got == ["", "hotel zürich", "café_bar x", "été été", "a b cd", "q1 q2 dec31"]


def test_clean_text_is_idempotent_and_case_blind(spark):
    words = seasonal_words(DEFAULT_SEASONAL_WORDS)
    from helpers import data_dir
    # Upper-casing the sharp s gives 'SS', which lower-cases to 'ss': a different word, not a case change.
    df = (spark.read.parquet(data_dir("sf0.01") + "/journal_lines.parquet").select("journal_text")
          .filter(~F.coalesce(F.col("journal_text").contains("ß"), F.lit(False))))
    once = df.select(clean_text("journal_text", words).alias("c"), clean_text(F.upper("journal_text"), words).alias("u"))
    twice = once.select("c", "u", clean_text("c", words).alias("cc"))
    assert twice.filter((F.col("c") != F.col("cc")) | (F.col("c") != F.col("u"))).count() == 0


def test_tokens_need_two_characters(spark):
    got = one_col(spark, ["a bb c dd jan"], lambda c: tokens(c, ["jan"]))
    assert got == [["bb", "dd"]]


def test_seasonal_words_parsing():
    assert seasonal_words(" Jan, FEB ,,mar ") == ["jan", "feb", "mar"]
    assert seasonal_words(None) == []


def test_comma_list_and_zeros(spark):
    assert one_col(spark, [" Gift,  hamper,,", None], lambda c: comma_list(c, lower=True)) == [["gift", "hamper"], []]
    assert one_col(spark, ["000", "0300", "5"], strip_leading_zeros) == ["0", "300", "5"]
