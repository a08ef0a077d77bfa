"""What proposed configuration changes would do to the scored lines, before anyone adopts them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS
from ledgerflow.operators.config import market_settings, overlaid_settings
from ledgerflow.operators.netoff import with_configured_amounts
from ledgerflow.plans.scoring import apply_finance_rules, prepared_lines, score_lines, stored_or_new_models
from ledgerflow.runtime import cut_lineage
from ledgerflow.sources.tables import read_table

# Sum transaction amounts, and net off only within one currency.
TRANSACTION_AMOUNTS = {
    "AMOUNT_COL": "Amount(Transaction)", "THRESHOLD_SUMBY": "Amount(Transaction)",
    "NET_OFF_GROUPBY": "GLAccount,OperatingLocation,ProfitCenter,TEXT(S4Journal),TransactionCurrency"}
JUDGED = ["prediction", "netoff", "threshold"]


def config_change_impact(spark: SparkSession, base_dir: str, overrides: Mapping[str, str] = TRANSACTION_AMOUNTS,
                         process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                         seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """Lines whose prediction, net-off or threshold flag changes if all markets adopt ``overrides``.

    Lines are read and scored by the models once; only the finance rules run
    under both configurations.  Nothing that is stored changes.  ``models``
    may name a folder written by ``training.run_training``.
    """
    cfg = read_table(spark, base_dir, "run_config")
    run = stored_or_new_models(spark, base_dir, process_types, seasonal, models)
    prepared = prepared_lines(spark, base_dir, process_types)
    scores = cut_lineage(score_lines(prepared, run, with_influence=False, own_ids=True).select("line_id", "prediction"), "model-predictions")

    def judged(rows: DataFrame, name: str) -> DataFrame:
        # Written one after the other: a plan of both sides takes much memory to compile.
        return cut_lineage(apply_finance_rules(rows, scores).select("line_id", "market", F.struct(*JUDGED).alias(name)), f"{name}-flags")

    plain = prepared.drop(*market_settings(cfg, process_types).columns)
    # One row per market.
    proposed = with_configured_amounts(plain.join(
        F.broadcast(overlaid_settings(cfg, process_types, overrides)), F.col("market") == F.col("_cfg_market"), "left").drop("_cfg_market"))
    both = judged(prepared, "old").join(judged(proposed, "new").drop("market").hint("shuffle_hash"), "line_id")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "line_id", "market", *(F.col(f"{when}.{c}").alias(f"{when}_{c}") for c in JUDGED for when in ("old", "new")))
