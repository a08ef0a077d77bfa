"""Numbering rows into folds, and finding lines with a wrong label."""

from __future__ import annotations

from helpers import make_df
from ledgerflow.plans.label_check import RANGE_BITS, label_suspects, with_fold
from ledgerflow.sources.schemas import TABLES


def test_folds_follow_the_order_of_ids_across_ranges(spark):
    step = 2 ** (RANGE_BITS - 2) + 7
    ids = [(i - 20) * step for i in range(60)]
    rows = [("M", key, i) for key in ("a", "b") for i in ids[:: 1 if key == "a" else 3]]
    found = with_fold(spark.createDataFrame(rows, "market string, key string, row_id long").repartition(5)).collect()
    for key, own in (("a", ids), ("b", ids[::3])):
        assert {r.row_id: r.fold for r in found if r.key == key} == {row_id: place % 5 for place, row_id in enumerate(own)}


def test_a_wrong_label_is_found(spark, tmp_path):
    """Training lines made up for the test; 5 is labelled wrongly, 30 alone has its label."""
    make_df(spark, TABLES["account_map"], [{"seq": 1, "account": "A", "process_type": "AP", "market": "EU2", "expense_type": "1_Trip"}]
            ).write.parquet(f"{tmp_path}/account_map.parquet")
    rows = [(i, "Deductible" if (i % 2 == 0) != (i == 5) else "Non-deductible", "Hotel stay" if i % 2 == 0 else "Party wine")
            for i in range(30)] + [(30, "1 year", "hotel STAY")]
    make_df(spark, TABLES["journal_training"], [
        {"row_id": i, "market": "EU2", "gl_account": "A", "journal_text": text, "tax_category": label} for i, label, text in [*rows, rows[0]]]
        ).write.parquet(f"{tmp_path}/journal_training.parquet")
    found = {r.row_id: r for r in label_suspects(spark, str(tmp_path)).collect()}
    assert {i: (r.key, r.tax_category, r.prediction) for i, r in found.items()} == {
        5: ("1_Trip", "Deductible", "Non-deductible"), 30: ("1_Trip", "1 year", "Deductible")}
    assert found[30].label_probability == 0 and 0 < found[5].label_probability < 0.5 < found[5].confidence
