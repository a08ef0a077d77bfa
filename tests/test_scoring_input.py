"""What scoring moves between tasks: whole lines once, and short ids of their groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.operators import netoff as N
from ledgerflow.operators.merge import short_key
from ledgerflow.plans import scoring
from ledgerflow.plans.config_impact import config_change_impact
from ledgerflow.plans.scored_output import scored_output_upsert
from ledgerflow.plans.tax_position import tax_class_totals
from ledgerflow.plans.training import TrainingRun, run_training
from ledgerflow.runtime import cut_lineage


def test_prepared_lines_are_joined_by_id_without_another_shuffle(spark, sf0001):
    prepared = scoring.prepared_lines(spark, sf0001, DEFAULT_PROCESS_TYPES)
    by_id = prepared.groupBy("line_id").agg(F.count("*").alias("n"))
    assert "Exchange" not in by_id._jdf.queryExecution().executedPlan().toString()
    assert by_id.where("n > 1").isEmpty() and not by_id.isEmpty()


def test_group_ids_are_short_and_tell_groups_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), ("ab", "c"), ("a", None), ("x" * 5000, "")]
    lines = spark.createDataFrame([(i, *row, *[None] * 5) for i, row in enumerate(rows)],
                                  "i int, gl_account string, profit_center string, operating_location string, journal_text string, "
                                  "amount_base string, amount_transaction string, transaction_currency string")
    ids = [r[0] for r in lines.orderBy("i").select(N.group_id(F.lit("GLAccount,ProfitCenter"))).collect()]
    assert ids[3] is None and ids[1] == ids[2]
    assert len({bytes(x) for x in ids if x}) == 3 and {len(x) for x in ids if x} == {16}


def test_key_types_are_computed_once(spark, sf0001):
    """Several steps of scoring join the type of each key; they read it from a table."""
    types = TrainingRun(spark, sf0001).types
    assert "Aggregate" not in types._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [scored_output_upsert, tax_class_totals])
def test_corrections_reach_scored_lines_without_moving_whole_lines(spark, sf0001, query):
    """Long line keys are only dealt out before their corrections are written, never with all columns of a line."""
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(mtd_period" not in plan and "hashpartitioning(coalesce(mtd_period" not in plan


def test_lines_are_neither_sorted_nor_broadcast_to_meet_what_is_known_of_them(spark, sf0001):
    prepared = scoring.prepared_lines(spark, sf0001, DEFAULT_PROCESS_TYPES)
    scores = cut_lineage(prepared.select("line_id", F.lit("Deductible").alias("prediction")))
    for result in (scoring.apply_finance_rules(prepared, scores), config_change_impact(spark, sf0001), scored_output_upsert(spark, sf0001)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        joins = [step for step in plan.splitlines() if "Join [line_id" in step]
        assert joins and all("ShuffledHashJoin" in step for step in joins)


def test_vocabularies_are_joined_within_tasks(spark, sf0001, tmp_path):
    """They grow with the data, so they are never sent whole to all tasks, however small their files are."""
    run_training(spark, sf0001, str(tmp_path / "models"))
    for run in (TrainingRun(spark, sf0001, materialise=False), scoring.StoredModels(spark, str(tmp_path / "models"))):
        lines = scoring.prepared_lines(spark, sf0001, DEFAULT_PROCESS_TYPES)
        plan = scoring.score_lines(lines, run)._jdf.queryExecution().executedPlan().toString()
        joins = [step for step in plan.splitlines() if "Join [market" in step and ", term#" in step]
        assert joins and all("ShuffledHashJoin" in step for step in joins)


def test_short_keys_tell_nulls_and_neighbours_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), ("ab", "c"), (None, "x"), (None, "x"), ("", "x"), ("x", None), (None, None)]
    keys = [bytes(r[0]) for r in spark.createDataFrame(rows, "a string, b string").select(short_key(["a", "b"])).collect()]
    assert keys[1] == keys[2] and keys[3] == keys[4] and len(set(keys)) == 6


def test_scores_are_the_same_when_ids_are_known_to_be_unique(spark, sf0001):
    run = TrainingRun(spark, sf0001)
    lines = scoring.prepared_lines(spark, sf0001, DEFAULT_PROCESS_TYPES)
    grouped, own = (sorted(scoring.score_lines(lines, run, own_ids=own_ids).select(
        "line_id", "market", "key", "prediction", F.round("confidence", 9), "influence").collect()) for own_ids in (False, True))
    assert own == grouped and any(r.influence for r in own) and any(r.prediction is None for r in own)


def test_flags_are_found_without_the_groups_of_the_other(spark, sf0001):
    prepared = scoring.prepared_lines(spark, sf0001, DEFAULT_PROCESS_TYPES)
    plan = scoring.apply_finance_rules(prepared, prepared.select("line_id", F.lit("x").alias("prediction")))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "rule-groups" in line]
    assert scans and not any("netoff_values" in line and "threshold_values" in line for line in scans)
