"""Searches for journal lines: what they find, and how little of the stored table they read."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import make_df
from ledgerflow.plans.audit import Search, audit_search, find, store_lines
from ledgerflow.sources.schemas import TABLES
from ledgerflow.sources.tables import read_table


def scan_of(df) -> tuple[int, int]:
    """Files opened and rows read by the one scan of a query, from its metrics."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = (plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan).collectLeaves()
    metrics = leaves.apply(0).metrics()
    return tuple(metrics.get(name).get().value() for name in ("numFiles", "numOutputRows"))


def test_each_condition_reads_a_small_share(spark, tmp_path, sf001):
    root = store_lines(read_table(spark, sf001, "journal_lines"), str(tmp_path / "lines"))
    stored = spark.read.parquet(root)
    n_files, n_rows = len(stored.inputFiles()), stored.count()
    some = stored.where("gl_account is not null and posted_on is not null").orderBy("line_id").first()
    for search in (Search("a", account=some.gl_account), Search("d", posted_from=some.posted_on, posted_to=some.posted_on)):
        files, rows = scan_of(find(stored, search))
        assert files < n_files / 4 and find(stored, search).count() <= rows < n_rows / 4
    # Files are opened, but only row groups that can hold the document are read.
    document = Search("n", document=some.document_number)
    assert find(stored, document).count() <= scan_of(find(stored, document))[1] < n_rows / 4


def test_conditions_and_dates(spark, tmp_path):
    """Lines made up for the test; 2 is delivered twice."""
    dates = {1: "20250630", 2: "30.06.2025", 3: "2025-06-30", 4: "20250631", 5: None, 6: "20250701", 7: " 20250630", 8: "31.05.2025"}
    make_df(spark, TABLES["journal_lines"], [
        {"line_id": i, "market": "M", "gl_account": "A" if i != 6 else "A ", "posting_date": d, "document_number": str(i % 2)}
        for i, d in [*dates.items(), (2, dates[2])]]).write.parquet(f"{tmp_path}/journal_lines.parquet")
    june = {"posted_from": dt.date(2025, 6, 1), "posted_to": dt.date(2025, 6, 30)}
    searches = [Search("june", **june), Search("since", posted_from=dt.date(2025, 6, 30)), Search("account", account="A"),
                Search("both", account="A", document="0", **june), Search("none", document="2")]
    found = sorted((r.search, r.line_id) for r in audit_search(spark, str(tmp_path), searches).collect())
    expected = {"june": [1, 2], "since": [1, 2, 6], "account": [1, 2, 3, 4, 5, 7, 8], "both": [2]}
    assert found == sorted((s, i) for s, ids in expected.items() for i in ids)
    alone = audit_search(spark, str(tmp_path), searches[1:2]).collect()
    assert sorted(r.line_id for r in alone) == expected["since"]


def test_searches_need_names_of_their_own(spark, sf0001):
    for searches in ([], [Search("a"), Search("a", account="A")]):
        with pytest.raises(ValueError):
            audit_search(spark, sf0001, searches)
