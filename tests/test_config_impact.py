"""Configured amount columns, and the impact of configuration changes."""

from __future__ import annotations

import pytest

from helpers import make_df
from ledgerflow.plans import finance_rules, scoring, training
from ledgerflow.plans.config_impact import config_change_impact
from ledgerflow.sources.schemas import TABLES

GROUP = "GLAccount"


def folder_of(spark, root, settings: dict) -> str:
    """Lines, a mapping and training rows made up for the test."""
    def line(i, account, base, transaction, currency="EUR"):
        return {"line_id": i, "market": "M", "mtd_period": "2025001", "document_number": str(i), "gl_account": account, "amount_base": base,
                "amount_transaction": transaction, "transaction_currency": currency, "journal_text": "taxi", "posting_item": "1"}
    tables = {
        # Account A nets off in transaction amounts only, B in base amounts only, C in both but over two currencies.
        "journal_lines": [line(1, "A", "10", "7"), line(2, "A", "-9", "-7.00"), line(3, "B", "5", "60000"), line(4, "B", "-5", "1"),
                          line(5, "C", "3", "3"), line(6, "C", "-3", "-3", "USD")],
        "account_map": [{"seq": i, "account": a, "process_type": "AP", "market": "M", "expense_type": "Trip"} for i, a in enumerate("ABC")],
        "journal_training": [{"row_id": 1, "market": "M", "gl_account": "A", "journal_text": "taxi", "tax_category": "Deductible"}],
        "run_config": [{"seq": i, "market": "M", "parameter": p, "value": v} for i, (p, v) in enumerate(settings.items())]}
    for name, rows in tables.items():
        make_df(spark, TABLES[name], rows).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_sums_use_the_configured_amounts(spark, tmp_path):
    base = folder_of(spark, tmp_path, {"NET_OFF_GROUPBY": GROUP, "THRESHOLD_GROUPBY": GROUP, "AMOUNT_COL": "Amount(Transaction)",
                                       "THRESHOLD_SUMBY": " Amount(Transaction) "})
    netoff = {r.line_id: r.netoff for r in finance_rules.netoff_pairs(spark, base).collect()}
    assert netoff == {1: "Yes", 2: "Yes", 3: "No", 4: "No", 5: "Yes", 6: "Yes"}
    threshold = {r.line_id: r.threshold for r in finance_rules.threshold_flag(spark, base).collect()}
    assert threshold == {1: "Yes", 2: "Yes", 3: "No", 4: "No", 5: "Yes", 6: "Yes"}


def test_changes_are_listed_with_old_and_new_values(spark, tmp_path):
    base = folder_of(spark, tmp_path / "in", {"NET_OFF_GROUPBY": GROUP, "THRESHOLD_GROUPBY": GROUP})
    training.run_training(spark, base, str(tmp_path / "models"))
    models = str(tmp_path / "models")
    overrides = {"AMOUNT_COL": "Amount(Transaction)", "THRESHOLD_SUMBY": "Amount(Transaction)", "NET_OFF_GROUPBY": "GLAccount,TransactionCurrency"}
    found = sorted(map(tuple, config_change_impact(spark, base, overrides, models=models).collect()))
    same = ("Deductible", "Deductible")
    assert found == [(1, "M", *same, "No", "Yes", "Yes", "Yes"), (2, "M", *same, "No", "Yes", "Yes", "Yes"),
                     (3, "M", *same, "Yes", "No", "Yes", "No"), (4, "M", *same, "Yes", "No", "Yes", "No"),
                     (5, "M", *same, "Yes", "No", "Yes", "Yes"), (6, "M", *same, "Yes", "No", "Yes", "Yes")]
    assert config_change_impact(spark, base, {}, models=models).isEmpty()


@pytest.mark.parametrize("overrides", [{}, {"THRESHOLD_AMOUNT": "1", "OW_RL_FM_TEXT_CHATFIELD_COL": "invoice", "OW_OUTPUT_FM_TEXT_CHATFIELD_COL": "new"}])
def test_values_are_those_of_full_scoring(spark, sf0001, tmp_path, overrides):
    """The new configuration, stored as further rows, gives what the impact report says."""
    models = str(tmp_path / "models")
    training.run_training(spark, sf0001, models)
    impact = {r.line_id: r for r in config_change_impact(spark, sf0001, overrides, models=models).collect()}
    assert bool(impact) == bool(overrides)
    folder = tmp_path / "changed"
    for name in ("journal_lines", "account_map", "run_config"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "run_config" and overrides:
            markets = [r[0] for r in table.select("market").distinct().collect()]
            rows = [{"seq": 10**6 + i, "market": m, "parameter": p, "value": v} for i, (m, (p, v)) in enumerate(
                (m, o) for m in markets for o in overrides.items())]
            table = table.unionByName(make_df(spark, table.schema, rows))
        table.write.parquet(f"{folder}/{name}.parquet")
    before, after = ({r.line_id: (r.prediction, r.netoff, r.threshold) for r in scoring.score_journal(spark, f, models=models).collect()}
                     for f in (sf0001, str(folder)))
    changed = {i: (*before[i], *after[i]) for i in before if before[i] != after[i]}
    assert changed == {i: (r.old_prediction, r.old_netoff, r.old_threshold, r.new_prediction, r.new_netoff, r.new_threshold)
                       for i, r in impact.items()}
