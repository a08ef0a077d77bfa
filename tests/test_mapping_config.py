"""Mapping lookups and configuration resolution on hand-made rows."""

from __future__ import annotations

from helpers import make_df
from ledgerflow.operators import config as C
from ledgerflow.operators import mapping as M
from ledgerflow.sources.schemas import ACCOUNT_MAP, RUN_CONFIG

P = ["AP", "EXP"]


def amap(spark):
    return make_df(spark, ACCOUNT_MAP, [
        {"seq": 5, "account": "A1", "process_type": "AP", "market": "M1", "expense_type": "Travel"},
        {"seq": 2, "account": "A1", "process_type": "EXP", "market": "M1", "expense_type": "Meals"},
        {"seq": 1, "account": "A1", "process_type": "GL", "market": "M1", "expense_type": "Rent"},
        {"seq": 3, "account": "A1", "process_type": "AP", "market": "M2", "expense_type": "Fuel"},
        {"seq": 4, "account": None, "process_type": "AP", "market": "M1", "expense_type": "Gifts"},
        {"seq": 6, "account": "A2", "process_type": "AP", "market": "M1", "expense_type": None},
    ])


def lines(spark):
    return spark.createDataFrame([(1, "M1", "A1"), (2, "M1", "A9"), (3, "M1", None), (4, "M2", "A1"),
                                  (5, "M1", "A2"), (6, "M1", " A1")], "line_id long, market string, gl_account string")


def test_first_wins_smallest_seq_and_blanks(spark):
    out = {r.line_id: (r.expense_type, r.map_seq) for r in M.with_first_wins(lines(spark), amap(spark), P).collect()}
    assert out == {1: ("Meals", 2), 2: ("", None), 3: ("", None), 4: ("Fuel", 3), 5: ("", 6), 6: ("", None)}


def test_left_join_fans_out(spark):
    out = sorted((r.line_id, r.map_seq) for r in M.join_all_mappings(lines(spark), amap(spark), P).collect())
    assert out == [(1, 2), (1, 5), (2, None), (3, None), (4, 3), (5, 6), (6, None)]


def test_semi_and_anti_join(spark):
    kept = sorted(r.line_id for r in M.mapped_only(lines(spark), amap(spark), P).collect())
    dropped = sorted(r.line_id for r in M.unmapped_only(lines(spark), amap(spark), P).collect())
    assert kept == [1, 4, 5] and dropped == [2, 3, 6]


def config(spark):
    return make_df(spark, RUN_CONFIG, [
        {"seq": 1, "market": "M1", "process_type": None, "parameter": "THRESHOLD_AMOUNT", "value": "100"},
        {"seq": 3, "market": "M1", "process_type": "AP", "parameter": "THRESHOLD_AMOUNT", "value": "200"},
        {"seq": 9, "market": "M1", "process_type": "GL", "parameter": "THRESHOLD_AMOUNT", "value": "900"},
        {"seq": 2, "market": "M1", "process_type": None, "parameter": "NET_OFF_GROUPBY", "value": "GLAccount, Foo"},
        {"seq": 4, "market": "M1", "process_type": None, "parameter": "OW_RL_FM_TEXT_CHATFIELD_COL", "value": " , "},
        {"seq": 5, "market": "M2", "process_type": None, "parameter": "THRESHOLD_AMOUNT", "value": "5e3x"},
    ])


def test_last_wins_ignores_other_process_types(spark):
    out = {(r.market, r.parameter): (r.value, r.seq) for r in C.resolve(config(spark), P).collect()}
    assert out[("M1", "THRESHOLD_AMOUNT")] == ("200", 3)
    assert out[("M2", "THRESHOLD_AMOUNT")] == ("5e3x", 5)


def test_overlay_adds_overrides_to_every_market(spark):
    out = {(r.market, r.parameter): (r.value, r.source) for r in C.overlay(config(spark), P, {"THRESHOLD_AMOUNT": "7"}).collect()}
    assert out[("M1", "THRESHOLD_AMOUNT")] == ("7", "override")
    assert out[("M2", "THRESHOLD_AMOUNT")] == ("7", "override")
    assert out[("M1", "NET_OFF_GROUPBY")] == ("GLAccount, Foo", "config")


def test_validate_statuses(spark):
    out = {(r.market, r.parameter): r.status for r in C.validate(config(spark), P).collect()}
    assert out[("M1", "THRESHOLD_AMOUNT")] == "ok"
    assert out[("M2", "THRESHOLD_AMOUNT")] == "invalid"
    assert out[("M1", "NET_OFF_GROUPBY")] == "invalid"
    assert out[("M1", "OW_RL_FM_TEXT_CHATFIELD_COL")] == "empty"
    assert out[("M1", "AMOUNT_COL")] == "missing"
    assert len(out) == 2 * len(C.REQUIRED_PARAMETERS)


def test_browse_and_filter(spark):
    cfg = config(spark)
    assert sorted(r.seq for r in C.browse(cfg, "M1", None).collect()) == [1, 2, 3, 4, 9]
    assert sorted(r.seq for r in C.browse(cfg, "M1", "AP").collect()) == [3]
    assert sorted(r.seq for r in C.filter_for_market(cfg, "M1", ["GL"]).collect()) == [1, 2, 4, 9]
    m = amap(spark)
    assert sorted(r.seq for r in M.browse_mapping(m, "M1", " AP , ").collect()) == [4, 5, 6]
