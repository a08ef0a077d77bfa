"""Retraining with the categories that reviewers and correctors decided."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS
from ledgerflow.operators import labelled as LB
from ledgerflow.operators.merge import latest_per_key
from ledgerflow.plans.corrections import CORRECTION_COLUMNS, REVIEW_COLUMNS, accepted_latest
from ledgerflow.plans.scoring import StoredModels, keyed_lines, score_lines
from ledgerflow.plans.training import TrainingRun, registry_table, write_model_tables
from ledgerflow.runtime import cut_lineage, new_work_dir
from ledgerflow.sources.schemas import LINE_KEY
from ledgerflow.sources.tables import read_table

GROUP = ["market", "key"]
ROW = ["row_id", "market", "gl_account", "journal_text", "tax_category"]


def decided_categories(requests: DataFrame) -> DataFrame:
    """The latest decision on each line key: ``prediction`` of a review or a correction, the review's at equal times."""
    kinds = [("prediction", CORRECTION_COLUMNS, False), ("review", REVIEW_COLUMNS, True)]
    corrected, reviewed = (accepted_latest(requests, kind, columns).select(*LINE_KEY, "prediction", "received_at", F.lit(is_review).alias("is_review"))
                           for kind, columns, is_review in kinds)
    return latest_per_key(corrected.unionByName(reviewed), LINE_KEY, ["received_at", "is_review"])


def feedback_rows(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Training rows from decisions: market, account and text are those of the latest extraction of the line.

    Their ``row_id`` is a text that no training line has, so they count
    beside equal training lines.  Decisions on unknown lines give no row.
    """
    decided = decided_categories(requests).select(*(F.col(k).alias(f"_{k}") for k in LINE_KEY), F.col("prediction").alias("tax_category"))
    same_key = F.lit(True)
    for k in LINE_KEY:
        same_key &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    found = lines.select(*LINE_KEY, "line_id", "market", "journal_text", "extracted_at").join(decided, same_key)
    latest = latest_per_key(found.drop(*decided.columns[:-1]), LINE_KEY, ["extracted_at", "line_id"])
    return latest.withColumn("row_id", F.concat(F.lit("line "), "line_id")).select(*ROW)


def write_models(run: TrainingRun, out_dir: str) -> str:
    """Store the models of a run under ``out_dir``, a new folder, with their results and registry rows."""
    types = cut_lineage(run.types, "key-types")
    write_model_tables(run.final_model(), out_dir)
    types.write.mode("errorifexists").parquet(f"{out_dir}/results")
    registry_table(types, run.process_types, run.seasonal_text).write.mode("errorifexists").parquet(f"{out_dir}/registry")
    return out_dir


def retrain_with_feedback(spark: SparkSession, base_dir: str, process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                          seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None,
                          model_dir: str | None = None) -> DataFrame:
    """Retrain all models with the decisions on scored lines, store them, and list the lines they predict differently.

    The new models go to ``model_dir``, a new folder that scoring jobs can
    read.  ``models`` may name a folder of ``training.run_training`` with the
    old ones.  A decision changes only the model of its own key, so only
    lines of such keys are scored again.
    """
    amap, lines = read_table(spark, base_dir, "account_map"), read_table(spark, base_dir, "journal_lines")

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        return cut_lineage(LB.keyed_training_rows(rows, amap, process_types).select(*ROW, "key", "class"), name)
    training = keyed(read_table(spark, base_dir, "journal_training").withColumn("row_id", F.col("row_id").cast("string")), "training-rows")
    feedback = keyed(feedback_rows(lines, read_table(spark, base_dir, "correction_requests")), "feedback-rows")
    touched = feedback.select(*GROUP).distinct()

    def run_of(rows: DataFrame) -> TrainingRun:
        return TrainingRun(spark, base_dir, process_types, seasonal, rows=rows)
    new = StoredModels(spark, write_models(run_of(training.unionByName(feedback)), model_dir or new_work_dir(spark, "retrained-models")))
    old = StoredModels(spark, models) if models else run_of(training.join(touched, GROUP, "left_semi"))

    again = keyed_lines(lines.select("line_id", "market", "gl_account", "journal_text"), amap, process_types).join(touched, GROUP, "left_semi")
    again = cut_lineage(again.select("line_id", *GROUP, "journal_text"), "lines-to-score")
    # The old predictions are written first: both scorings at once would compete for tasks and memory.
    before, after = (score_lines(again, run, with_influence=False).select(
        "line_id", *GROUP, F.col("prediction").alias(f"{when}_prediction"), F.col("confidence").alias(f"{when}_confidence"))
        for when, run in (("old", old), ("new", new)))
    before = cut_lineage(before, "old-predictions")
    return before.join(after.drop(*GROUP).hint("shuffle_hash"), "line_id").where(~F.col("old_prediction").eqNullSafe(F.col("new_prediction"))).select(
        "line_id", *GROUP, "old_prediction", "new_prediction", "old_confidence", "new_confidence")
