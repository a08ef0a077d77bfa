"""Each stage of the corpus pipeline on a few rows, with columns named like those that the stages add."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words int, score string, kept int, _id int"


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark made up for the test; one in five labels is held out."""
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1000 + i, 0, i % 2) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, words("question", 20))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture
def run(spark, folder):
    stages = dict(pipeline.STAGES)

    def run(stage: str, texts: dict) -> dict:
        rows = [(i, t, "en", f"s{i % 3}", len(t or ""), -7, "mine", -8, -9) for i, t in texts.items()]
        kept = stages[stage](spark, spark.createDataFrame(rows, SCHEMA), folder)
        assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        found = kept.collect()
        assert all((r.n_words, r.score, r.kept, r["_id"], r.n_chars or 0) == (-7, "mine", -8, -9, len(r.text or "")) for r in found)
        assert stages[stage](spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
        return {r.doc_id: r.text for r in found}
    return run


def test_toxic_documents_go(run):
    texts = {1000 + i: f"{words('plain', 8)} {'awful' if i % 2 else 'lovely'} {i}" for i in range(600)} | {1: None, 2: "", 3: "awful awful"}
    kept = run("toxicity", texts)
    assert {1, 2} <= set(kept) and 3 not in kept
    assert {i for i in kept if i >= 1000} == set(range(1000, 1600, 2))


def test_copied_passages_go(run):
    copied = words("copied", 15)
    assert run("line dedup", {1: copied + "\nfirst text", 2: copied + "\nsecond text", 3: copied, 4: None, 5: ""}) == {
        1: copied + "\nfirst text", 2: "second text", 4: None, 5: ""}


def test_one_near_duplicate_stays(run):
    text = words("w", 200)
    kept = run("near duplicates", {1: text, 2: text + " more", 3: text, 4: words("v", 200), 5: None, 6: "", 7: None})
    assert len({1, 2, 3} & set(kept)) == 1 and {4, 5, 6, 7} <= set(kept)


def test_benchmark_documents_go(run):
    mixed = f"{words('own', 500)} {words('question', 20)}"  # a fortieth of it
    assert set(run("benchmark decontamination", {1: words("question", 20), 2: mixed, 3: None, 4: "?"})) == {2, 3, 4}


def test_all_rows_are_packed_whole(spark, folder):
    docs = spark.createDataFrame([(i, t, *[None] * 7) for i, t in enumerate([None, "", words("w", 3000), "one"])], SCHEMA)
    places = dict(pipeline.STAGES)["best-fit packing"](spark, docs, folder).collect()
    assert {p.doc_id for p in places} == {0, 1, 2, 3} and max(p.offset + p.length for p in places) == 2048
