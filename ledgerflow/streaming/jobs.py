"""Streaming jobs over landed journal lines and correction requests.

Each job reads a Parquet stream with the declared schema, applies every
micro-batch with ``foreachBatch`` as a keyed merge into a snapshot table, and
records progress in a checkpoint folder.  Merges are idempotent (replaying a
micro-batch after a failure gives the same table), so the end result does
not depend on how the input was split into micro-batches or how often the
query was stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import parse_amount
from ledgerflow.operators.merge import latest_per_key, null_safe_condition, short_key
from ledgerflow.plans.corrections import CORRECTION_COLUMNS, ORDER
from ledgerflow.sources.keyed_tables import KeyedTable
from ledgerflow.sources.requests import parse_requests
from ledgerflow.sources.schemas import LINE_KEY
from ledgerflow.sources.snapshots import PartFolder, SnapshotTable
from ledgerflow.sources.tables import stream_source

CURRENT_LINE_COLUMNS = ["line_id", "market", "mtd_period", "document_number", "gl_account",
                        "posting_item", "ledger", "entity_bu", "source_document_no", "journal_text",
                        "amount_base", "extracted_at"]
TOTAL_KEY = ["market", "mtd_period"]


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- current lines: latest extraction per business key -------------------------------------------

def merge_current_lines(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest row per business key over the current table and a batch (null keys equal)."""
    rows = batch.select(*CURRENT_LINE_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_LINE_COLUMNS).unionByName(rows)
    return latest_per_key(rows, LINE_KEY, ["extracted_at", "line_id"])


def current_lines_table(spark: SparkSession, table_root: str) -> KeyedTable:
    return KeyedTable(spark, table_root, LINE_KEY, "mtd_period")


def run_lines_dedup(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Maintain the current-lines table under ``table_root`` from the journal-line stream.

    A micro-batch rewrites only the parts of the table whose rows it changes.
    """
    table = current_lines_table(spark, table_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, merge_current_lines)

    stream = stream_source(spark, source, "journal_lines", max_files_per_trigger)
    return _run(stream.select(*CURRENT_LINE_COLUMNS), handle, checkpoint, available_now)


# --- running totals per market and period -------------------------------------------------------

def period_totals_stream(lines: DataFrame) -> DataFrame:
    """Streaming totals per (market, mtd_period), each line_id counted once.

    ``dropDuplicates`` keeps the seen line ids in the state store (no
    watermark: a line is counted once however late it arrives), and the
    aggregate state holds one row per (market, period).
    """
    once = lines.select("line_id", "market", "mtd_period", "amount_base").dropDuplicates(["line_id"])
    amount = parse_amount("amount_base")
    return once.groupBy(*TOTAL_KEY).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.count(F.when(amount.isNull(), 1)).alias("n_null_amount"))


def run_period_totals(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the totals table under ``table_root`` up to date (update mode, keyed upsert)."""
    table = SnapshotTable(spark, table_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = table.read()
        if current is None:
            table.commit(batch)
            return
        kept = current.join(batch.select(*TOTAL_KEY), null_safe_condition(current, batch.select(*TOTAL_KEY), TOTAL_KEY),
                            "left_anti")
        table.commit(kept.unionByName(batch))

    stream = period_totals_stream(stream_source(spark, source, "journal_lines", max_files_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- prediction overwrites arriving on a stream ---------------------------------------------------

def run_corrections_stream(spark: SparkSession, source: str, work_root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Apply prediction-overwrite batches as they arrive.

    Records are kept in ``received/`` (one part per micro-batch, written
    once even when the micro-batch is replayed), so a request batch is judged as a whole even when its records
    arrive in different micro-batches: for every request batch touched by a
    micro-batch, all keys of that batch are recomputed from everything
    received so far and replaced in the target table.  Rejected batches are
    reported under ``rejected/``.
    """
    received = PartFolder(spark, f"{work_root}/received")
    reports = PartFolder(spark, f"{work_root}/rejected")
    target = SnapshotTable(spark, f"{work_root}/target")

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"mb{batch_id:010d}"
        received.write(name, batch.filter(F.col("kind") == "prediction"))
        parsed = parse_requests(received.read()).withColumn("_invalid", ~F.col("parsed") | (F.col("missing_keys") > 0))
        touched = received.read([name]).select("batch_id").distinct()
        bad = parsed.filter("_invalid").select("batch_id").distinct()
        affected_keys = parsed.join(touched, "batch_id", "left_semi").filter(~F.col("_invalid")) \
            .select(*LINE_KEY).distinct()
        good = parsed.join(bad, "batch_id", "left_anti")
        candidates = good.join(affected_keys, null_safe_condition(good, affected_keys, LINE_KEY), "left_semi")
        latest = latest_per_key(candidates.select(*CORRECTION_COLUMNS, "record_index"), LINE_KEY, ORDER) \
            .select(*CORRECTION_COLUMNS)
        current = target.read()
        if current is None:
            merged = latest
        else:
            kept = current.join(affected_keys, null_safe_condition(current, affected_keys, LINE_KEY), "left_anti")
            merged = kept.unionByName(latest)
        target.commit(merged)
        problems = parsed.join(touched, "batch_id", "left_semi").join(bad, "batch_id", "left_semi")
        reports.write(name, problems.select("batch_id", "record_index", "missing_keys", "parsed"))

    stream = stream_source(spark, source, "correction_requests", max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)


# --- scoring arriving journal lines ---------------------------------------------------------------

SCORED_STREAM_COLUMNS = [*LINE_KEY, "line_id", "market", "extracted_at", "expense_type", "key", "processed_text",
                         "prediction", "confidence", "class_probabilities", "influence_parameter",
                         "oper_unit_split", "rule"]


def score_batch(batch: DataFrame, amap: DataFrame, cfg: DataFrame, models, process_types) -> DataFrame:
    """Row-local scoring of a batch of lines: mapping, model, unit split and overwrite rules 1-3.

    Net-off, threshold and rule 4 need complete groups and are left to the
    batch scoring job.
    """
    from ledgerflow.functions.text import clean_text
    from ledgerflow.operators import rules as R
    from ledgerflow.plans.scoring import RULE_REASONS, prepare, probability_text, score_lines

    prepared = prepare(batch, amap, cfg, process_types)
    scores = score_lines(prepared, models, own_ids=True).drop("market", "key")
    scored = prepared.join(scores.hint("shuffle_hash"), "line_id")
    rule = R.rule_number()
    hit = rule.isNotNull()
    reasons = F.create_map(*[x for k, v in RULE_REASONS.items() for x in (F.lit(k), F.lit(v))])
    return scored.select(
        *LINE_KEY, "line_id", "market", "extracted_at", "expense_type", "key",
        clean_text("journal_text", models.words).alias("processed_text"),
        F.when(hit, R.rule_prediction(rule)).otherwise(F.col("prediction")).alias("prediction"),
        F.when(hit, F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(hit, F.lit("N/A")).otherwise(F.coalesce(probability_text(F.col("probabilities")), F.lit("")))
        .alias("class_probabilities"),
        F.when(hit, reasons[rule]).otherwise(F.array_join("influence", ", ")).alias("influence_parameter"),
        R.oper_unit_split("operating_location").alias("oper_unit_split"), rule.alias("rule"))


def merge_scored_lines(current: DataFrame | None, scored: DataFrame) -> DataFrame:
    """Latest extraction per business key over the scored table and a batch."""
    if current is not None:
        return latest_per_key(current.unionByName(scored), LINE_KEY, ["extracted_at", "line_id"])
    # Each line comes once, so its id is enough to find it: whole lines are neither sorted nor grouped by their keys.
    latest = scored.groupBy(short_key(LINE_KEY)).agg(F.max(F.struct("extracted_at", "line_id")).alias("latest")).select("latest.line_id")
    return scored.join(latest.hint("shuffle_hash"), "line_id", "left_semi")


def scored_lines_table(spark: SparkSession, table_root: str) -> KeyedTable:
    return KeyedTable(spark, table_root, LINE_KEY, "mtd_period")


def run_score_stream(spark: SparkSession, source: str, base_dir: str, models_dir: str, table_root: str,
                     checkpoint: str, process_types=None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Score journal lines as they land and upsert them by business key into the scored table.

    Models come from a ``training.run_training`` folder; the account mapping
    and configuration are read from ``base_dir``.  Each micro-batch rewrites
    only the parts of the table that it changes; for a business key the latest extraction
    wins, so replays and late re-deliveries converge to the same table.
    """
    from ledgerflow.defaults import DEFAULT_PROCESS_TYPES
    from ledgerflow.plans.scoring import StoredModels
    from ledgerflow.sources.tables import read_table

    process_types = list(process_types or DEFAULT_PROCESS_TYPES)
    models = StoredModels(spark, models_dir)
    amap = read_table(spark, base_dir, "account_map")
    cfg = read_table(spark, base_dir, "run_config")
    table = scored_lines_table(spark, table_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(score_batch(batch, amap, cfg, models, process_types), merge_scored_lines)

    stream = stream_source(spark, source, "journal_lines", max_files_per_trigger)
    return _run(stream, handle, checkpoint, available_now)
