"""Suggested expense types for unmapped accounts, and the model behind them."""

from __future__ import annotations

from helpers import make_df
from ledgerflow.operators.many_classes import fit, predict
from ledgerflow.plans import account_suggestions
from ledgerflow.plans.account_suggestions import suggest_account_mapping
from ledgerflow.sources.schemas import TABLES


def test_hundreds_of_classes(spark):
    """Each class has a word of its own and shares others; rows made up for the test."""
    rows = [("M", 3 * i + j, f"class{i:03d}", [f"own{i}", "common", f"half{i % 2}"]) for i in range(300) for j in range(2)]
    rows += [("N", 5000, "only", ["own1"]), ("N", 5001, "only", [])]
    model = fit(spark.createDataFrame(rows, "market string, id long, class string, tokens array<string>"), "market", lambda df: df)
    texts = [("M", i, [f"own{i}", "half0", "unknown"]) for i in range(300)] + [
        ("M", 300, ["common"]), ("M", 301, ["unknown"]), ("M", 302, []), ("N", 303, ["own1"]), ("O", 304, ["own1"])]
    found = {r.id: r.prediction for r in predict(spark.createDataFrame(texts, "market string, id long, tokens array<string>"), model).collect()}
    assert found == {i: f"class{i:03d}" for i in range(300)} | {300: found[300], 303: "only"}


def test_lines_vote_and_ties_go_to_the_smallest_name(spark, tmp_path):
    """Accounts, mappings and texts are made up for the test."""
    mapped = [("T", " Travel "), ("F", "Fuel"), ("B", " ")]
    make_df(spark, TABLES["account_map"], [
        {"seq": i, "account": a, "process_type": "AP", "market": "M", "expense_type": e} for i, (a, e) in enumerate(mapped)]
        ).write.parquet(f"{tmp_path}/account_map.parquet")
    make_df(spark, TABLES["journal_training"], [
        {"row_id": i, "market": "M", "gl_account": a, "journal_text": t, "tax_category": None}
        for i, (a, t) in enumerate([("T", "hotel"), ("T", "taxi"), ("F", "diesel"), ("F", "petrol"), ("B", "ignored")])]
        ).write.parquet(f"{tmp_path}/journal_training.parquet")
    lines = [("X", "HOTEL!"), ("X", "taxi"), ("X", "Diesel"), ("X", "ignored"), ("Y", "diesel"), ("Y", "hotel"), ("Z", None), ("Z", "jan"),
             ("B", "petrol"), (None, "hotel"), ("T", "diesel")]
    make_df(spark, TABLES["journal_lines"], [
        {"line_id": i, "market": "M", "gl_account": a, "journal_text": t} for i, (a, t) in enumerate([*lines, *lines[:0]])]
        ).write.parquet(f"{tmp_path}/journal_lines.parquet")
    assert sorted(map(tuple, suggest_account_mapping(spark, str(tmp_path)).collect())) == [
        ("M", "B", 1, "Fuel", 1), ("M", "X", 4, "Travel", 2), ("M", "Y", 2, "Fuel", 1), ("M", "Z", 2, None, 0)]


def test_a_short_key_stands_for_each_text(spark, sf0001, monkeypatch):
    """Words to judge are moved beside the id of their text, so it must not be the text itself."""
    judged = []
    monkeypatch.setattr(account_suggestions, "predict", lambda texts, model: judged.append(texts) or predict(texts, model))
    suggest_account_mapping(spark, sf0001)
    ids = [bytes(r.id) for r in judged[0].where("market = 'NA1'").select("id").collect()]
    assert ids and len(set(ids)) == len(ids) and {len(i) for i in ids} == {16}


def test_texts_to_judge_stay_where_they_are(spark, sf0001, monkeypatch):
    judged = []
    predict = account_suggestions.predict
    monkeypatch.setattr(account_suggestions, "predict", lambda *a: judged.append((a[0], predict(*a))) or judged[0][1])
    assert not account_suggestions.suggest_account_mapping(spark, sf0001).isEmpty()
    texts, _ = judged[0]
    assert "Exchange" not in texts.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
