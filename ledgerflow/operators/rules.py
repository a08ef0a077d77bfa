"""Finance rules applied after prediction: operating-unit split and overwrite rules.

Overwrite rules, first match wins:

1. source 'PREV' and the account's 5th character is 1 or 2 -> 'FX';
2. account from character 5 ('.0' removed) is all digits starting 1 or 2,
   the profit centre (digits, leading zeros ignored) equals the configured
   one, and the unit code (location from character 6) and segment code
   (from character 7), '.0' removed, equal the configured ones -> 'Payment';
3. the lower-cased text contains a configured keyword -> the configured class.

Rule 4 is prepared here as a flag: threshold 'Yes' and a keyword of the
second list; it imposes its class only when the model predicts
'Non-deductible', so the scoring job applies it after prediction.
All rules are one ordered ``when`` chain; nulls never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import (DIGITS, comma_list, drop_dot_zero, from_position,
                                          strip_leading_zeros, strip_ws, truncated_number)

GROUP_UNITS = (784, 786, 789)
COUNTRY_UNIT = 948


def oper_unit_split(location: str | Column = "operating_location") -> Column:
    """'Group' for unit codes 784, 786, 789 or >= 800 except 948; otherwise 'Country'."""
    v = truncated_number(from_position(location, 6))
    group = v.isin(*[float(u) for u in GROUP_UNITS]) | ((v >= 800) & (v != float(COUNTRY_UNIT)))
    return F.when(F.coalesce(group, F.lit(False)), "Group").otherwise("Country")


def contains_any(text: Column, keywords: Column) -> Column:
    """True when ``text`` contains one of ``keywords`` (false for null text or list)."""
    return F.coalesce(F.exists(keywords, lambda k: text.contains(k)), F.lit(False))


def rule_number() -> Column:
    """Smallest matching rule (1, 2, 3) of a line joined to its market settings, else null."""
    acct5 = from_position("gl_account", 5)
    rule1 = (F.col("gltb_source") == "PREV") & F.substring(acct5, 1, 1).isin("1", "2")
    acct_digits = drop_dot_zero(acct5)
    pc = strip_ws(F.col("profit_center"))
    rule2 = (acct_digits.rlike(DIGITS) & F.substring(acct_digits, 1, 1).isin("1", "2")
             & pc.rlike(DIGITS) & (strip_leading_zeros(pc) == F.col("OW_RL_FM_PROFIT_CENTRE"))
             & (drop_dot_zero(from_position("operating_location", 6)) == F.col("OW_RL_FM_OPER_UNIT"))
             & (drop_dot_zero(from_position("segment", 7)) == F.col("OW_RL_FM_SEGMENT")))
    text = F.lower(F.col("journal_text"))
    rule3 = contains_any(text, comma_list(F.col("OW_RL_FM_TEXT_CHATFIELD_COL"), lower=True))
    return (F.when(F.coalesce(rule1, F.lit(False)), 1)
            .when(F.coalesce(rule2, F.lit(False)), 2)
            .when(rule3, 3))


def rule_prediction(rule: Column) -> Column:
    return (F.when(rule == 1, F.lit("FX"))
            .when(rule == 2, F.lit("Payment"))
            .when(rule == 3, F.col("OW_OUTPUT_FM_TEXT_CHATFIELD_COL")))


def rule4_ready(threshold: Column) -> Column:
    """Threshold 'Yes' and a keyword of the second list in the lower-cased text."""
    text = F.lower(F.col("journal_text"))
    kw = comma_list(F.col("OW_RL_FM_TEXT_CHATFIELD_COL_CND_TH_AMT"), lower=True)
    return F.coalesce((threshold == "Yes") & contains_any(text, kw), F.lit(False))
