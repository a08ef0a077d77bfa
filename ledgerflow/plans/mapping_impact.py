"""What saved changes of the account mapping do to the journal lines: other expense types, other predictions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS
from ledgerflow.operators.mapping import first_wins_table
from ledgerflow.plans.corrections import MAPPING_KEY, upsert_mapping
from ledgerflow.plans.scoring import score_lines, stored_or_new_models
from ledgerflow.runtime import cut_lineage
from ledgerflow.sources.tables import lines_once, read_table


def mapping_after_saves(amap: DataFrame, requests: DataFrame) -> DataFrame:
    """The mapping with all valid saves, in lookup order.

    A saved row takes the first place of the rows that it replaces.  Rows
    for new keys come last, in the order of their requests.  ``seq`` is a
    struct that sorts this way.
    """
    replaced = amap.groupBy(*MAPPING_KEY).agg(F.min("seq").alias("replaced_seq"))
    after = upsert_mapping(amap, requests).join(replaced, MAPPING_KEY, "left")
    place = F.coalesce("seq", "replaced_seq")
    return after.withColumn("seq", F.struct(place.isNull().alias("is_new"), F.coalesce(place, "ref").alias("place"))).drop("replaced_seq")


def changed_accounts(before: DataFrame, after: DataFrame, process_types: Sequence[str]) -> DataFrame:
    """``market, gl_account, old_expense_type, new_expense_type`` of accounts that two mappings treat differently."""
    def looked_up(amap: DataFrame, name: str) -> DataFrame:
        return first_wins_table(amap, process_types).select(
            F.col("_m_market").alias("market"), F.col("_m_account").alias("gl_account"), F.col("_m_expense_type").alias(name))
    names = ["old_expense_type", "new_expense_type"]
    both = looked_up(before, names[0]).join(looked_up(after, names[1]), ["market", "gl_account"], "full_outer").fillna("", names)
    return both.where(F.col(names[0]) != F.col(names[1]))


def mapping_change_impact(spark: SparkSession, base_dir: str, process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                          seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """Lines whose expense type changes with the saved mapping requests, with their old and new predictions.

    The models stay those trained under the old mapping; ``models`` may name
    a folder written by ``training.run_training``.  Only lines of changed
    accounts are tokenised and scored, under both keys in one pass.
    """
    amap = read_table(spark, base_dir, "account_map")
    after = mapping_after_saves(amap, read_table(spark, base_dir, "mapping_requests"))
    lines = lines_once(read_table(spark, base_dir, "journal_lines"), ["line_id", "market", "gl_account", "journal_text"])
    changed = cut_lineage(lines.join(changed_accounts(amap, after, process_types), ["market", "gl_account"]), "remapped-lines")
    run = stored_or_new_models(spark, base_dir, process_types, seasonal, models)
    keyed = changed.withColumn("key", F.explode(F.array("old_expense_type", "new_expense_type")))
    # Each line has two different keys, so two predictions.
    predictions = score_lines(keyed, run, with_influence=False).groupBy("line_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "prediction"))).alias("by_key"))
    return changed.join(predictions, "line_id").select(
        "line_id", "market", "gl_account", "old_expense_type", "new_expense_type",
        F.col("by_key")[F.col("old_expense_type")].alias("old_prediction"), F.col("by_key")[F.col("new_expense_type")].alias("new_prediction"))
