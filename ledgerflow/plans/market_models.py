"""Classifiers that each market defines for itself: key columns, classes, seasonal words, process types.

One training job serves all markets.  A definition table has one row per
market; it is stored with the models as their registry, and scoring takes
every parameter from there.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES, EXTRA_CLASSES, allowed_classes
from ledgerflow.functions.scalars import is_blank
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS, clean_text, seasonal_words
from ledgerflow.operators import labelled as LB
from ledgerflow.operators import naive_bayes as NB
from ledgerflow.operators.mapping import with_first_wins
from ledgerflow.plans.scoring import StoredModels, expense_types_by_id, score_lines
from ledgerflow.plans.training import write_model_tables
from ledgerflow.runtime import cut_lineage, cut_lineage_by, new_work_dir, partitions_for
from ledgerflow.sources.tables import lines_once, read_table, training_once

GROUP = ["market", "key"]
# Columns of lines and training rows that a market may build its model keys from.
KEY_CHOICES = ["expense_type", "ledger", "entity_bu", "gl_account"]
DEFAULT_KEY = ["expense_type", "ledger"]
# Markets that report by quarter also write quarters into their texts.
QUARTERS = ["q1", "q2", "q3", "q4"]


def default_definitions(markets: DataFrame, key_columns: Sequence[str] = DEFAULT_KEY,
                        extra_words: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One definition for each ``market``: (market, key_columns, allowed_classes, seasonal_words, process_types)."""
    if extra_words is None:
        extra_words = dict.fromkeys(EXTRA_CLASSES, QUARTERS)

    def texts(values):
        return F.array(*map(F.lit, values)).cast("array<string>")
    months = seasonal_words(DEFAULT_SEASONAL_WORDS)
    words = texts(months)
    for market, extra in extra_words.items():
        words = F.when(F.col("market") == market, texts([*months, *extra])).otherwise(words)
    return markets.select("market").distinct().select(
        "market", texts(key_columns).alias("key_columns"), allowed_classes("market").alias("allowed_classes"),
        words.alias("seasonal_words"), texts(DEFAULT_PROCESS_TYPES).alias("process_types"))


def _check(definitions: DataFrame) -> None:
    """Definitions are a small table written by people; mistakes in it fail before any training."""
    used = {r[0] for r in definitions.select(F.explode("key_columns")).distinct().collect()}
    if used - set(KEY_CHOICES):
        raise ValueError(f"unknown key columns {sorted(map(str, used - set(KEY_CHOICES)))}; choose from {KEY_CHOICES}")
    if not definitions.groupBy("market").count().where("count > 1").isEmpty():
        raise ValueError("a market has more than one definition")


def _keyed(rows: DataFrame, definitions: DataFrame) -> DataFrame:
    """``rows`` of known expense types with the key that their market builds, and the text without its seasonal words."""
    # One row per market, so the definitions are always small enough to be sent to all tasks.
    own = rows.join(F.broadcast(definitions), "market", "left")
    values = F.create_map(*(x for c in KEY_CHOICES for x in (F.lit(c), F.col(c).cast("string"))))
    parts = F.transform("key_columns", lambda name: F.coalesce(values[name], F.lit("")))
    words = F.transform("seasonal_words", lambda word: F.lower(F.trim(word)))
    return own.withColumn("key", F.array_join(parts, "_")).withColumn("journal_text", clean_text("journal_text", words))


def train(training: DataFrame, amap: DataFrame, definitions: DataFrame, out_dir: str) -> str:
    """Train all markets and write ``results``, ``models/...`` and ``registry`` under ``out_dir``, a new folder.

    Rows train once per row_id if their tax category is exactly one of the
    market's classes and their expense type isn't blank.  Markets without a
    definition train nothing.
    """
    _check(definitions)
    rows = training_once(training.select("row_id", "market", "gl_account", "ledger", "entity_bu", "journal_text", "tax_category"))
    keyed = _keyed(with_first_wins(rows, amap, definitions), definitions).where(
        ~is_blank("expense_type") & F.array_contains("allowed_classes", F.col("tax_category")))
    keyed = cut_lineage(keyed.select("row_id", *GROUP, "journal_text", F.col("tax_category").alias("class")), "keyed-rows")
    # The texts are clean already, so no further words are left out.
    types = cut_lineage(LB.key_types(keyed, []), "key-types")
    trained = types.where("type = 'trained'").select(*GROUP)
    write_model_tables(NB.fit(keyed.join(trained, GROUP, "left_semi"), "row_id", [], keep=cut_lineage), out_dir)
    types.write.mode("errorifexists").parquet(f"{out_dir}/results")
    saved = types.where("type in ('trained', 'single_class')").groupBy("market").agg(F.array_sort(F.collect_list("key")).alias("model_keys"))
    (definitions.join(saved, "market", "left").withColumn("model_keys", F.coalesce("model_keys", F.array().cast("array<string>")))
     .withColumn("n_models", F.size("model_keys")).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/registry"))
    return out_dir


def score(lines: DataFrame, amap: DataFrame, model_dir: str) -> DataFrame:
    """``line_id, market, key, prediction, confidence`` of every line, by the models and the registry in ``model_dir``.

    Lines whose expense type is blank, or whose key has no model, have no
    prediction and confidence 0.  In markets without a definition the key is null too.
    """
    spark = lines.sparkSession
    registry = spark.read.parquet(f"{model_dir}/registry").drop("model_keys", "n_models")
    partitions = partitions_for(lines)
    once = lines_once(lines.select("line_id", "market", "gl_account", "ledger", "entity_bu", "journal_text").repartition(partitions, "line_id"))
    typed = once.join(expense_types_by_id(lines, amap, registry, partitions).hint("shuffle_hash"), "line_id")
    keyed = cut_lineage_by(_keyed(typed, registry).select("line_id", *GROUP, "expense_type", "journal_text"), "line_id", "keyed-lines", partitions)
    columns = ["line_id", *GROUP, "prediction", "confidence"]
    known = score_lines(keyed.where(~is_blank("expense_type")), StoredModels(spark, model_dir, words=[]), with_influence=False, own_ids=True)
    unknown = keyed.where(is_blank("expense_type")).withColumns(
        {"prediction": F.lit(None).cast("string"), "confidence": F.lit(0.0)})
    return known.select(columns).unionByName(unknown.select(columns))


def score_market_models(spark: SparkSession, base_dir: str, definitions: DataFrame | None = None,
                        model_dir: str | None = None) -> DataFrame:
    """Train each market by its own definition, store the models, and score all journal lines with them.

    ``definitions`` defaults to keys of expense type and ledger for all
    markets.  The models go to ``model_dir``, a new folder that later runs of ``score`` can read.
    """
    training, lines, amap = (read_table(spark, base_dir, t) for t in ("journal_training", "journal_lines", "account_map"))
    if definitions is None:
        definitions = default_definitions(training.select("market").union(lines.select("market")))
    return score(lines, amap, train(training, amap, definitions, model_dir or new_work_dir(spark, "market-models")))
