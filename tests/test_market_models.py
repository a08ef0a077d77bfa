"""Models that markets define for themselves."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, make_df, rows_of_spark
from ledgerflow import runtime
from ledgerflow.plans import market_models as M
from ledgerflow.plans import scoring
from ledgerflow.sources.schemas import TABLES


def test_default_key_and_words_score_like_the_common_models(spark, sf001):
    markets = spark.read.parquet(f"{sf001}/journal_lines.parquet").select("market")
    own = M.score_market_models(spark, sf001, M.default_definitions(markets, ["expense_type"], {}))
    assert_same_rows(rows_of_spark(own), rows_of_spark(scoring.score_documents(spark, sf001)))


@pytest.fixture(scope="module")
def small(spark):
    """Two markets with the same rows; made up for the test."""
    def row(i, market, text, label, ledger="L1"):
        return {"row_id": i, "line_id": i, "market": market, "gl_account": "A", "ledger": ledger, "entity_bu": "B",
                "journal_text": text, "tax_category": label}
    rows = [row(10 * n + i, market, text, label, ledger) for n, market in enumerate(["X", "Y", "Z"]) for i, (text, label, ledger) in enumerate([
        ("taxi spring", "yes", "L1"), ("hotel autumn", "no", "L1"), ("taxi autumn", "", "L1"), ("taxi", "maybe", "L2")])]
    amap = make_df(spark, TABLES["account_map"], [
        {"seq": i, "account": "A", "process_type": "AP", "market": m, "expense_type": "Trip"} for i, m in enumerate("XYZ")])
    return make_df(spark, TABLES["journal_training"], rows), amap, row


def test_each_market_uses_its_own_definition(spark, small, tmp_path):
    training, amap, row = small
    definitions = spark.createDataFrame([
        ("X", ["expense_type", "ledger"], ["yes", "no", ""], [" Spring", "autumn"], ["AP"]),
        ("Y", ["expense_type"], ["yes", "no", "maybe"], [], ["AP"])],
        "market string, key_columns array<string>, allowed_classes array<string>, seasonal_words array<string>, process_types array<string>")
    folder = M.train(training, amap, definitions, str(tmp_path / "models"))
    registry = {r.market: r for r in spark.read.parquet(f"{folder}/registry").collect()}
    assert registry["X"].model_keys == ["Trip_L1"] and registry["Y"].model_keys == ["Trip"]
    assert registry["X"].seasonal_words == [" Spring", "autumn"] and set(registry) == {"X", "Y"}
    lines = make_df(spark, TABLES["journal_lines"], [
        row(1, "X", "spring HOTEL", None), row(2, "Y", "hotel", None), row(3, "X", "hotel", None, "L2"), row(4, "Z", "hotel", None),
        {**row(5, "X", "hotel", None), "gl_account": "unmapped"}, row(6, "X", "spring", None)])
    found = {r.line_id: r for r in M.score(lines, amap, folder).collect()}
    assert [found[i].key for i in range(1, 7)] == ["Trip_L1", "Trip", "Trip_L2", None, "_L1", "Trip_L1"]
    assert [found[i].prediction for i in range(1, 6)] == ["no", "no", None, None, None]
    assert found[3].confidence == found[4].confidence == found[5].confidence == 0
    # Without known words the classes' shares decide: three classes with one row each, the first by name.
    assert found[6].prediction == "" and found[6].confidence == pytest.approx(1 / 3)


def test_wrong_definitions_and_empty_tables(spark, small, tmp_path):
    training, amap, _ = small
    markets = training.select("market")
    with pytest.raises(ValueError, match="unknown key columns"):
        M.train(training, amap, M.default_definitions(markets, ["colour"]), str(tmp_path / "a"))
    with pytest.raises(ValueError, match="more than one"):
        twice = M.default_definitions(markets)
        M.train(training, amap, twice.union(twice), str(tmp_path / "b"))
    none = M.train(training.limit(0), amap, M.default_definitions(markets), str(tmp_path / "c"))
    lines = make_df(spark, TABLES["journal_lines"], [{"line_id": 1, "market": "X", "gl_account": "A"}])
    assert [(r.key, r.prediction, r.confidence) for r in M.score(lines, amap, none).collect()] == [("Trip_", None, 0.0)]


def test_tasks_hold_a_limited_number_of_lines(spark, small, tmp_path, monkeypatch):
    """More lines are dealt out to more tasks, whatever number of partitions the session sets."""
    training, amap, row = small
    folder = M.train(training, amap, M.default_definitions(training), str(tmp_path / "models"))
    lines = make_df(spark, TABLES["journal_lines"], [row(i, "X", "taxi", None) for i in range(60)])
    written = []
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(M, "cut_lineage_by", lambda *a: written.append(a[-1]) or runtime.cut_lineage_by(*a))
    assert M.score(lines, amap, folder).count() == 60 and written == [12]
