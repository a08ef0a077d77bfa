"""The stored table of scored journal lines, corrected in place.

It has one row per line key: the latest extraction of the line, scored, and
the latest accepted correction of its prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
from ledgerflow.functions.text import DEFAULT_SEASONAL_WORDS
from ledgerflow.operators.merge import latest_per_key, short_key
from ledgerflow.plans.corrections import correct_predictions, rejected_keys
from ledgerflow.plans.scoring import SCORED_COLUMNS, prepared_lines, scored_lines
from ledgerflow.runtime import cut_lineage
from ledgerflow.sources.keyed_tables import KeyedTable
from ledgerflow.sources.schemas import LINE_KEY
from ledgerflow.sources.snapshots import SnapshotTable
from ledgerflow.sources.tables import read_table

STORED_SCHEMA = ", ".join(f"{c} {t}" for t, columns in {
    "string": """market mtd_period document_number gltb_source segment posting_date gl_account partner_entity posting_item
                 journal_text operating_location ledger cost_center profit_center amount_transaction transaction_currency
                 entity_bu source_document_no expense_type processed_text key prediction influence class_probabilities
                 netoff threshold oper_unit_split""",
    "long": "line_id correction_batch", "decimal(18,2)": "amount", "double": "confidence",
    "timestamp": "extracted_at corrected_at"}.items() for c in columns.split())
STORED_COLUMNS = [*("influence" if c == "influence_parameter" else c for c in SCORED_COLUMNS if c != "rule"), "extracted_at"]
CORRECTED = ["correction_batch", "corrected_at"]


def latest_extractions(prepared: DataFrame) -> DataFrame:
    """``line_key, line_id`` of the latest extraction of each line key, the key as a short digest."""
    return (prepared.groupBy(short_key(LINE_KEY).alias("line_key"))
            .agg(F.max(F.struct("extracted_at", "line_id")).alias("latest")).select("line_key", "latest.line_id"))


def _stored(scored: DataFrame) -> DataFrame:
    return scored.drop("influence").withColumnRenamed("influence_parameter", "influence").withColumns({
        "correction_batch": F.lit(None).cast("long"), "corrected_at": F.lit(None).cast("timestamp")})


def latest_scored(spark: SparkSession, base_dir: str, process_types: Sequence[str] = DEFAULT_PROCESS_TYPES,
                  seasonal: str | Iterable[str] = DEFAULT_SEASONAL_WORDS, models: str | None = None) -> DataFrame:
    """Scored lines, the latest extraction of each line key, none corrected yet."""
    prepared = prepared_lines(spark, base_dir, process_types)
    scored = scored_lines(spark, base_dir, process_types, seasonal, models, prepared)
    latest = latest_extractions(prepared).select("line_id")
    return _stored(scored.join(latest.hint("shuffle_hash"), "line_id", "left_semi")).select(*STORED_COLUMNS, *CORRECTED)


def _coming(corrections: DataFrame) -> DataFrame:
    """Corrections under names that stored rows don't have."""
    return corrections.select(*(F.col(k).alias(f"_{k}") for k in LINE_KEY), F.col("prediction").alias("_prediction"),
                              F.col("confidence").alias("_confidence"), "batch_id", "received_at")


def _corrected(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored rows beside the correction of their key; the newer decision counts."""
    newer = F.col("batch_id").isNotNull() & (
        F.col("corrected_at").isNull() | (F.struct("received_at", "batch_id") >= F.struct("corrected_at", "correction_batch")))
    new = {"prediction": "_prediction", "confidence": "_confidence", "correction_batch": "batch_id", "corrected_at": "received_at"}
    return rows.select(*(
        F.when(newer, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new
        else F.coalesce(c, f"_{c}").alias(c) if c in LINE_KEY else F.col(c)
        for c in columns))


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Set prediction, confidence and correction of the stored rows that newer corrections name.

    Corrections of unknown lines add rows.  A stored correction that is newer
    than the one that comes stays, so the order of deliveries doesn't matter.
    """
    same_key = F.lit(True)
    for k in LINE_KEY:
        same_key &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return _corrected(stored.join(_coming(corrections), same_key, "full_outer"), stored.columns)


def scored_output_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored output table with all accepted prediction overwrites applied.

    Corrections find their lines by short digests of the keys, and whole
    lines are joined by line_id, as they lie, so they are neither moved nor sorted again.
    """
    prepared = prepared_lines(spark, base_dir, DEFAULT_PROCESS_TYPES)
    come = _coming(correct_predictions(spark, base_dir))
    places = cut_lineage(latest_extractions(prepared).join(
        come.withColumn("line_key", short_key([f"_{k}" for k in LINE_KEY])), "line_key", "full_outer").drop("line_key"), "line-corrections")
    scored = _stored(scored_lines(spark, base_dir, DEFAULT_PROCESS_TYPES, DEFAULT_SEASONAL_WORDS, prepared=prepared))
    known = scored.join(places.where("line_id is not null").hint("shuffle_hash"), "line_id")
    unknown = places.where("line_id is null").drop("line_id")
    columns = [*STORED_COLUMNS, "correction_batch"]
    return _corrected(known.unionByName(unknown, allowMissingColumns=True), columns)


def stored_output(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, LINE_KEY, "mtd_period")


def merge_scored(stored: DataFrame | None, scored: DataFrame) -> DataFrame:
    """The latest extraction of each line, stored before or scored now; corrections made before stay."""
    if stored is None:
        return scored
    latest = latest_per_key(stored.unionByName(scored), LINE_KEY, ["extracted_at", "line_id"])
    made = stored.filter("correction_batch is not null").select(
        *LINE_KEY, "prediction", "confidence", F.col("correction_batch").alias("batch_id"), F.col("corrected_at").alias("received_at"))
    return apply_corrections(latest, made)


def run_scored_output(spark: SparkSession, base_dir: str, target_root: str, models: str | None = None) -> int:
    """Score the journal of a data folder and merge it into the stored table; returns how many of its parts changed.

    Lines of earlier deliveries stay.  Net-off and threshold are those of the
    delivery that a line came with.
    """
    return stored_output(spark, target_root).merge(latest_scored(spark, base_dir, models=models), merge_scored)


def run_scored_corrections(spark: SparkSession, base_dir: str, target_root: str, report_root: str) -> int:
    """Apply the accepted prediction overwrites of a data folder to the stored table; returns how many parts changed.

    Missing keys of rejected batches are reported in ``report_root``.  Before
    any line is scored, the table holds the corrections alone.
    """
    requests = read_table(spark, base_dir, "correction_requests")
    SnapshotTable(spark, report_root).commit_changed(rejected_keys(requests, "prediction"))

    def combine(stored: DataFrame | None, corrections: DataFrame) -> DataFrame:
        return apply_corrections(spark.createDataFrame([], STORED_SCHEMA) if stored is None else stored, corrections)
    return stored_output(spark, target_root).merge(correct_predictions(spark, base_dir), combine)
