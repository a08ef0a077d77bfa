"""Corrections: prediction overwrites, reviews and account-mapping saves.

Request batches are validated first; a correction or review batch with any
record lacking a key field (or an unparsable body) is rejected whole.  The
accepted records are reduced to the latest one per line key and upserted
into their target table, so running a job twice on the same batches leaves
the target unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import is_blank, strip_ws
from ledgerflow.operators.merge import accepted_records, latest_per_key, upsert
from ledgerflow.sources.requests import parse_requests
from ledgerflow.sources.schemas import LINE_KEY
from ledgerflow.sources.snapshots import SnapshotTable
from ledgerflow.sources.tables import read_table

CORRECTION_COLUMNS = [*LINE_KEY, "prediction", "confidence", "batch_id", "received_at"]
REVIEW_COLUMNS = [*LINE_KEY, "prediction", "model_prediction", "reviewer", "comment", "batch_id", "received_at"]
ORDER = ["received_at", "batch_id", "record_index"]


def json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request bodies parsed into typed fields, with parse flag and absent-key count."""
    parsed = parse_requests(read_table(spark, base_dir, "correction_requests"))
    return parsed.select("request_id", "batch_id", "record_index", "kind", "parsed", *LINE_KEY,
                         "prediction", "model_prediction", "reviewer", "comment", "confidence", "missing_keys")


def key_problems(requests: DataFrame) -> DataFrame:
    """One row per (request, key problem): '(body)' unparsable, absent or null key fields."""
    p = parse_requests(requests)
    problems = F.when(~F.col("parsed"), F.array(F.struct(F.lit("(body)").alias("key_name"), F.lit("unparsable").alias("reason")))) \
        .otherwise(F.concat(
            F.transform("absent_keys", lambda k: F.struct(k.alias("key_name"), F.lit("absent").alias("reason"))),
            F.transform("null_keys", lambda k: F.struct(k.alias("key_name"), F.lit("null").alias("reason")))))
    rows = p.select("request_id", "batch_id", "record_index", "kind", F.explode(problems).alias("p")).select(
        "request_id", "batch_id", "record_index", "kind", "p.key_name", "p.reason")
    rejecting = (rows.filter(F.col("reason").isin("absent", "unparsable")).select("batch_id").distinct()
                 .withColumn("batch_rejected", F.lit(True)))
    return (rows.join(rejecting, "batch_id", "left")
            .withColumn("batch_rejected", F.coalesce("batch_rejected", F.lit(False)))
            .select("request_id", "batch_id", "record_index", "kind", "key_name", "reason", "batch_rejected"))


def missing_keys_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key problem of every correction or review record, and whether its batch is rejected."""
    return key_problems(read_table(spark, base_dir, "correction_requests"))


def accepted(requests: DataFrame, kind: str) -> DataFrame:
    """Parsed records of ``kind`` from batches without any invalid record."""
    p = parse_requests(requests.filter(F.col("kind") == kind))
    return accepted_records(p.withColumn("_invalid", ~F.col("parsed") | (F.col("missing_keys") > 0)), "_invalid")


def accepted_latest(requests: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """Accepted records of ``kind``, latest per line key (received_at, batch_id, record_index)."""
    latest = latest_per_key(accepted(requests, kind).select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY], "record_index"),
                            LINE_KEY, ORDER)
    return latest.select(*columns)


def correct_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted prediction overwrites, one per line key."""
    return accepted_latest(read_table(spark, base_dir, "correction_requests"), "prediction", CORRECTION_COLUMNS)


def review_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted reviews, one per line key."""
    return accepted_latest(read_table(spark, base_dir, "correction_requests"), "review", REVIEW_COLUMNS)


def _apply(spark: SparkSession, updates: DataFrame, rejected: DataFrame, target_root: str,
           report_root: str) -> dict:
    """Keep the latest record of each line key, whether it was stored before or comes now."""
    table = SnapshotTable(spark, target_root)
    current = table.read()
    merged = updates if current is None else latest_per_key(
        current.unionByName(updates), LINE_KEY, ["received_at", "batch_id"])
    SnapshotTable(spark, report_root).commit_changed(rejected)
    return {"version": table.commit_changed(merged)}


def rejected_keys(requests: DataFrame, kind: str) -> DataFrame:
    """``batch_id, record_index, key_name`` of every missing key in rejected batches of ``kind``."""
    return key_problems(requests.filter(F.col("kind") == kind)).filter(
        F.col("batch_rejected") & F.col("reason").isin("absent", "unparsable")).select("batch_id", "record_index", "key_name")


def run_correct_predictions(spark: SparkSession, base_dir: str, target_root: str, report_root: str) -> dict:
    """Upsert accepted overwrites into the scored-output corrections table; report rejects.

    A new version is committed only when the content changes, so a repeated
    run changes nothing.
    """
    req = read_table(spark, base_dir, "correction_requests")
    return _apply(spark, accepted_latest(req, "prediction", CORRECTION_COLUMNS), rejected_keys(req, "prediction"), target_root, report_root)


def run_review_upsert(spark: SparkSession, base_dir: str, target_root: str, report_root: str) -> dict:
    """Upsert accepted reviews into the review table (never the scored output); report rejects."""
    req = read_table(spark, base_dir, "correction_requests")
    return _apply(spark, accepted_latest(req, "review", REVIEW_COLUMNS), rejected_keys(req, "review"), target_root, report_root)


MAPPING_FIELDS = ["account", "process_type", "market", "expense_type"]


def mapping_checks(requests: DataFrame) -> DataFrame:
    """Add ``missing`` (comma list of missing required fields) and ``valid``."""
    missing = F.array_join(F.filter(F.array(*[F.when(is_blank(c), F.lit(c)) for c in MAPPING_FIELDS]),
                                    lambda x: x.isNotNull()), ",")
    return requests.withColumn("missing", missing).withColumn("valid", F.col("missing") == "")


def mapping_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity of every mapping save request and the names of missing fields."""
    return mapping_checks(read_table(spark, base_dir, "mapping_requests")).select(
        "request_id", "batch_id", "valid", "missing")


MAPPING_KEY = ["account", "process_type", "market"]


def upsert_mapping(amap: DataFrame, requests: DataFrame) -> DataFrame:
    """Mapping after applying valid save requests (latest per key wins), with the time each was received."""
    valid = mapping_checks(requests).filter("valid")
    for c in MAPPING_FIELDS:
        valid = valid.withColumn(c, strip_ws(c))
    latest = latest_per_key(valid.select(*MAPPING_KEY, "expense_type", "imported", "received_at", "request_id"),
                            MAPPING_KEY, ["received_at", "request_id"])
    existing = amap.join(latest.select(*MAPPING_KEY), MAPPING_KEY, "left_anti")
    old = existing.select(F.lit("existing").alias("origin"), F.lit(None).cast("bigint").alias("ref"),
                          "seq", *MAPPING_KEY, "expense_type", "imported", F.lit(None).cast("timestamp").alias("received_at"))
    new = latest.select(F.lit("request").alias("origin"), F.col("request_id").alias("ref"),
                        F.lit(None).cast("bigint").alias("seq"), *MAPPING_KEY, "expense_type", "imported", "received_at")
    return old.unionByName(new)


def mapping_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account mapping after upserting valid save requests."""
    return upsert_mapping(read_table(spark, base_dir, "account_map"), read_table(spark, base_dir, "mapping_requests")).drop("received_at")


def run_mapping_upsert(spark: SparkSession, base_dir: str, target_root: str, report_root: str) -> dict:
    """Write the rejected requests and the new mapping version (only when it changes)."""
    req = read_table(spark, base_dir, "mapping_requests")
    rejected = mapping_checks(req).filter(~F.col("valid")).select("request_id", "batch_id", "missing")
    table = SnapshotTable(spark, target_root)
    current = table.read()
    merged = upsert_mapping(read_table(spark, base_dir, "account_map"), req)
    if current is not None:
        # Earlier saves stay unless a later request has their key.
        saved = merged.filter("origin = 'request'").unionByName(current.filter("origin = 'request'"))
        saved = latest_per_key(saved, MAPPING_KEY, ["received_at", "ref"])
        merged = upsert(current.filter("origin = 'existing'"), saved, MAPPING_KEY, null_safe=False)
    SnapshotTable(spark, report_root).commit_changed(rejected)
    return {"version": table.commit_changed(merged)}


def corrections_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market and period: corrected keys and lines; unmatched corrections on a null row."""
    corr = correct_predictions(spark, base_dir).select(*LINE_KEY)
    lines = read_table(spark, base_dir, "journal_lines").select("line_id", "market", *LINE_KEY)
    joined = corr.join(lines, LINE_KEY, "left").select(
        "market", F.when(F.col("market").isNotNull(), F.col("mtd_period")).alias("mtd_period"),
        F.struct(*LINE_KEY).alias("line_key"), "line_id")
    counted = joined.groupBy("market", "mtd_period").agg(
        F.countDistinct("line_key").alias("n_keys"), F.countDistinct("line_id").alias("n_lines"))
    # The row of unmatched corrections is there even when all match.
    none = spark.range(1).select(F.lit(None).cast("string").alias("market"), F.lit(None).cast("string").alias("mtd_period"),
                                 F.lit(0).cast("long").alias("n_keys"), F.lit(0).cast("long").alias("n_lines"))
    return counted.unionByName(none).groupBy("market", "mtd_period").agg(
        F.sum("n_keys").alias("n_keys"), F.sum("n_lines").alias("n_lines"))


def review_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: reviews confirming or overriding the model, with precision, recall and F1."""
    rv = review_upsert(spark, base_dir).filter(F.col("prediction").isNotNull() & F.col("model_prediction").isNotNull())
    lab = rv.select("prediction", "model_prediction",
                    F.explode(F.array_distinct(F.array("prediction", "model_prediction"))).alias("label"))
    g = lab.groupBy("label").agg(
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("n_reviewed"),
        F.count(F.when(F.col("model_prediction") == F.col("label"), 1)).alias("n_model"),
        F.count(F.when((F.col("prediction") == F.col("label")) & (F.col("model_prediction") == F.col("label")), 1))
        .alias("n_agree"))
    p = F.when(F.col("n_model") > 0, F.col("n_agree") / F.col("n_model")).otherwise(0.0)
    r = F.when(F.col("n_reviewed") > 0, F.col("n_agree") / F.col("n_reviewed")).otherwise(0.0)
    g = g.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return g.withColumn("f1", f1)
