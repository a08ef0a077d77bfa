"""Net-off, threshold and overwrite rules on hand-made lines, plus laws on sf0.01."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir, make_df
from ledgerflow.operators import netoff as N
from ledgerflow.operators import rules as R
from ledgerflow.plans import finance_rules
from ledgerflow.sources.schemas import JOURNAL_LINES, RUN_CONFIG
from ledgerflow.sources.tables import read_table

P = ["AP"]
GROUP = "GLAccount,OperatingLocation,ProfitCenter,TEXT(S4Journal)"


def cfg(spark, extra=()):
    rows = [
        {"seq": 1, "market": "M1", "parameter": "NET_OFF_GROUPBY", "value": GROUP},
        {"seq": 2, "market": "M1", "parameter": "THRESHOLD_GROUPBY", "value": GROUP},
        {"seq": 3, "market": "M1", "parameter": "THRESHOLD_AMOUNT", "value": "50000"},
        {"seq": 4, "market": "M1", "parameter": "OW_RL_FM_PROFIT_CENTRE", "value": "301537"},
        {"seq": 5, "market": "M1", "parameter": "OW_RL_FM_OPER_UNIT", "value": "800"},
        {"seq": 6, "market": "M1", "parameter": "OW_RL_FM_SEGMENT", "value": "4090"},
        {"seq": 7, "market": "M1", "parameter": "OW_RL_FM_TEXT_CHATFIELD_COL", "value": "Gift Card, spouse,"},
        {"seq": 8, "market": "M1", "parameter": "OW_OUTPUT_FM_TEXT_CHATFIELD_COL", "value": "Non-deductible"},
        {"seq": 9, "market": "M1", "parameter": "OW_RL_FM_TEXT_CHATFIELD_COL_CND_TH_AMT", "value": " Staff"},
        {"seq": 10, "market": "M3", "parameter": "OW_RL_FM_TEXT_CHATFIELD_COL", "value": ""},
        {"seq": 11, "market": "M3", "parameter": "OW_OUTPUT_FM_TEXT_CHATFIELD_COL", "value": "X"},
        *extra,
    ]
    return make_df(spark, RUN_CONFIG, rows)


def line(i, amount, text="t", market="M1", acct="0000100000", loc="U0001800", pc="300", **kw):
    return {"line_id": i, "market": market, "gl_account": acct, "operating_location": loc, "profit_center": pc,
            "journal_text": text, "amount_base": amount, **kw}


def flags(spark, rows, fn):
    df = fn(make_df(spark, JOURNAL_LINES, rows), cfg(spark), P)
    return {r.line_id: r for r in df.collect()}


def test_netoff_group(spark):
    rows = [line(1, "5"), line(2, "-5"),                       # zero-sum group
            line(3, None, text="b"), line(4, "N/A", text="b"),  # all amounts null: sums to 0
            line(5, "5", text="c", pc=None), line(6, "-5", text="c", pc=None),  # null group value
            line(7, "5", text="d", market="M2"), line(8, "-5", text="d", market="M2")]  # market without config
    out = flags(spark, rows, N.netoff_group_flags)
    assert {i: out[i].netoff_group for i in out} == {1: "Yes", 2: "Yes", 3: "Yes", 4: "Yes", 5: "No", 6: "No",
                                                     7: "No", 8: "No"}


def test_netoff_pairs_first_of_each_sign(spark):
    rows = [line(1, "5"), line(2, "-5"), line(3, "5"), line(4, "7"), line(5, "0"), line(6, "-3")]
    out = flags(spark, rows, N.netoff_flags)
    assert {i: out[i].netoff for i in out} == {1: "Yes", 2: "Yes", 3: "No", 4: "No", 5: "No", 6: "No"}


def test_netoff_pairs_order_by_line_id(spark):
    rows = [line(9, "5"), line(3, "5"), line(7, "-5"), line(1, "1"), line(2, "-2")]
    out = flags(spark, rows, N.netoff_flags)
    assert {i: out[i].netoff for i in out} == {9: "No", 3: "Yes", 7: "Yes", 1: "No", 2: "No"}


def test_large_pair_set_equals_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(N, "PAIR_RANGE", 8)  # so that the set takes many ranges
    amounts = {i: "-5" if i % 3 == 0 and i > 40 or i in (2, 3) else "5.00" for i in range(200)}
    pairs = min(sum(a == sign for a in amounts.values()) for sign in ("-5", "5.00"))
    first = {i for sign in ("-5", "5.00") for i in [i for i, a in amounts.items() if a == sign][:pairs]}
    out = flags(spark, [line(i, a) for i, a in amounts.items()] + [line(900, "7")], N.netoff_flags)
    assert {i for i in out if out[i].netoff == "Yes"} == first and len(out) == 201


def test_amounts_group_by_value(spark):
    extra = [{"seq": 20, "market": "M2", "parameter": "THRESHOLD_GROUPBY", "value": "Amount(Base)"}]
    rows = [line(1, "30000", market="M2"), line(2, "30000.00", market="M2"), line(3, "N/A", market="M2"), line(4, "9", market="M2")]
    df = N.threshold_flags(N.with_settings(make_df(spark, JOURNAL_LINES, rows), cfg(spark, extra), P))
    assert {r.line_id: r.threshold for r in df.collect()} == {1: "No", 2: "No", 3: "No", 4: "Yes"}


def test_threshold_strictly_below(spark):
    rows = [line(1, "49999.99", text="a"), line(2, "50000", text="b"), line(3, "-60000", text="c"),
            line(4, "30000", text="d"), line(5, "-30000.01", text="d"), line(6, "1", text="e", loc=None),
            line(7, "1", text="f", market="M2")]
    df = N.threshold_flags(N.with_settings(make_df(spark, JOURNAL_LINES, rows), cfg(spark), P))
    out = {r.line_id: r.threshold for r in df.collect()}
    assert out == {1: "Yes", 2: "No", 3: "No", 4: "Yes", 5: "Yes", 6: "No", 7: "No"}


def test_threshold_default_limit(spark):
    extra = [{"seq": 20, "market": "M2", "parameter": "THRESHOLD_GROUPBY", "value": "GLAccount"}]
    rows = [line(1, "49999", market="M2"), line(2, "50001", market="M2", acct="0000200000")]
    df = N.threshold_flags(N.with_settings(make_df(spark, JOURNAL_LINES, rows), cfg(spark, extra), P))
    assert {r.line_id: r.threshold for r in df.collect()} == {1: "Yes", 2: "No"}


def rules_of(spark, rows):
    df = N.threshold_flags(N.with_settings(make_df(spark, JOURNAL_LINES, rows), cfg(spark), P))
    rule = R.rule_number()
    out = df.select("line_id", rule.alias("rule"), R.rule_prediction(rule).alias("p"),
                    R.rule4_ready(F.col("threshold")).alias("r4"))
    return {r.line_id: (r.rule, r.p, r.r4) for r in out.collect()}


def test_overwrite_rules_order_and_nulls(spark):
    both = dict(gltb_source="PREV", acct="0000101000", pc="0301537", loc="U0001800", segment="SG00004090")
    rows = [
        line(1, "1", **both),                                              # rules 1 and 2 both true -> 1
        line(2, "1", **{**both, "gltb_source": "CURR"}),                   # rule 2
        line(3, "1", **{**both, "gltb_source": "CURR", "pc": "#"}),        # '#' profit centre -> no rule 2
        line(4, "1", text="Bought a GIFT CARD", acct="0000300000"),       # rule 3, keywords lower-cased
        line(5, "1", text="staff party", acct="0000300000"),               # rule-4 ready only
        line(6, "1", text="spouse", acct="0000300000", market="M3"),       # empty keyword list -> none
        line(7, "1", text=None, acct="0000300000"),                        # null text never matches
        line(8, "1", **{**both, "gltb_source": "CURR", "segment": "SG00004090.0", "loc": "U0001800.0"}),
    ]
    out = rules_of(spark, rows)
    assert out[1] == (1, "FX", False)
    assert out[2] == (2, "Payment", False)
    assert out[3][0] is None
    assert out[4] == (3, "Non-deductible", False)
    assert out[5] == (None, None, True)
    assert out[6] == (None, None, False)
    assert out[7] == (None, None, False)
    assert out[8][0] == 2


def test_pair_law_on_sf001(spark):
    base = data_dir("sf0.01")
    lines = read_table(spark, base, "journal_lines")
    flagged = N.netoff_flags(lines, read_table(spark, base, "run_config"), ["ACCR", "AP", "EXP", "GL", "PAY"])
    paired = flagged.filter((F.col("netoff") == "Yes") & (F.col("netoff_group") == "No"))
    sets = paired.groupBy("market", "netoff_values", F.abs("amount").alias("a")).agg(
        F.count(F.when(F.col("amount") >= 0, 1)).alias("pos"), F.count(F.when(F.col("amount") < 0, 1)).alias("neg"),
        F.sum("amount").alias("s"))
    assert sets.filter((F.col("pos") != F.col("neg")) | (F.col("s") != 0)).count() == 0
    assert paired.count() > 0
    assert flagged.count() == lines.select("line_id").distinct().count()


def test_summary_matches_flags(spark):
    base = data_dir("sf0.01")
    summary = finance_rules.netoff_summary(spark, base).agg(F.sum("n_lines"), F.sum("n_netoff")).first()
    pairs = finance_rules.netoff_pairs(spark, base)
    assert summary[0] == pairs.count()
    assert summary[1] == pairs.filter(F.col("netoff") == "Yes").count()


def test_heavy_groups_rank_and_bound(spark):
    base = data_dir("sf0.01")
    top = finance_rules.heavy_groups(spark, base, k=3).collect()
    by_market = {}
    for r in top:
        by_market.setdefault(r.market, []).append(r)
    for rows in by_market.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 3
        assert all(a.n_lines >= b.n_lines for a, b in zip(rows, rows[1:]))
