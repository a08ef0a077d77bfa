"""Expense tables: bronze ingest with quarantine, silver/gold refinement with
provenance, and the versioned expense table (as-of, history, update, delete,
restore)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.scalars import strip_ws
from ledgerflow.operators import versioned as V
from ledgerflow.operators.merge import latest_per_key
from ledgerflow.runtime import cut_lineage
from ledgerflow.sources import landing as LD
from ledgerflow.sources.snapshots import PartFolder
from ledgerflow.sources.tables import read_table

MONEY_SUM = "decimal(28,2)"


def bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted landed CSV records, typed by the declared expense schema."""
    return LD.bronze(read_table(spark, base_dir, "expense_landing")).select(*LD.BRONZE_COLUMNS)


def schema_enforce_reject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records that break the schema, with the first failing check."""
    return LD.quarantine(read_table(spark, base_dir, "expense_landing"))


def silver(bronze: DataFrame) -> DataFrame:
    """One current row per expense_id (latest landed_at, then larger landing_id), with provenance."""
    rows = bronze.filter(F.col("expense_id").isNotNull()).select(
        "expense_id", "amount", "expense_type", "gl_account", "entity_bu", "posted_on", "note",
        "file_name", "load_batch", "landing_id", "landed_at")
    cur = latest_per_key(rows, ["expense_id"], ["landed_at", "landing_id"])
    return cur.withColumn("expense_type", strip_ws("expense_type"))


def _month(c: str = "posted_on"):
    return F.date_format(F.col(c), "yyyy-MM")


def gold(silver_rows: DataFrame) -> DataFrame:
    """Per (expense_type, month): expenses, total amount, expenses without amount."""
    return silver_rows.groupBy("expense_type", _month().alias("month")).agg(
        F.count("*").alias("n_expenses"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("n_null_amount"))


def lineage(silver_rows: DataFrame) -> DataFrame:
    """Gold rows broken down by the landed file and load batch that produced them."""
    return silver_rows.groupBy("expense_type", _month().alias("month"), "file_name", "load_batch").agg(
        F.count("*").alias("n_rows"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"))


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver(LD.bronze(read_table(spark, base_dir, "expense_landing")))


def gold_tax_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold summary per expense type and month over the silver table."""
    return gold(_silver(spark, base_dir))


def lineage_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gold row's contributing files and load batches."""
    return lineage(_silver(spark, base_dir))


def run_refinement(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write bronze, quarantine, silver (with provenance) and gold under ``out_dir``.

    Every table is rebuilt from the landed records, so rerunning over the
    same input gives the same silver and gold.
    """
    landing = read_table(spark, base_dir, "expense_landing")
    paths = {n: f"{out_dir}/{n}" for n in ["bronze", "quarantine", "silver", "gold"]}
    LD.bronze(landing).write.mode("errorifexists").parquet(paths["bronze"])
    LD.quarantine(landing).write.mode("errorifexists").parquet(paths["quarantine"])
    sv = silver(spark.read.parquet(paths["bronze"]))
    sv.write.mode("errorifexists").parquet(paths["silver"])
    gold(spark.read.parquet(paths["silver"])).write.mode("errorifexists").parquet(paths["gold"])
    return paths


def as_of_version(spark: SparkSession, base_dir: str, version: int = 120) -> DataFrame:
    """The versioned expense table as it stood at ``version``."""
    return V.as_of(read_table(spark, base_dir, "expense_log"), version)


def version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes, deletes and live rows per commit version."""
    return V.history(read_table(spark, base_dir, "expense_log"))


def update_where(spark: SparkSession, base_dir: str, from_type: str = "Fuel", min_amount: str = "500.00",
                 to_type: str = "Travel") -> DataFrame:
    """Next snapshot after UPDATE ... SET expense_type = to_type WHERE type = from_type AND amount > min_amount."""
    pred = (F.col("expense_type") == from_type) & (F.col("amount") > F.lit(min_amount).cast("decimal(18,2)"))
    return V.update_where(read_table(spark, base_dir, "expense_log"), pred, {"expense_type": F.lit(to_type)})


def delete_where(spark: SparkSession, base_dir: str, expense_type: str = "Fines") -> DataFrame:
    """Next snapshot after DELETE WHERE expense_type = ``expense_type``."""
    return V.delete_where(read_table(spark, base_dir, "expense_log"), F.col("expense_type") == expense_type)


def restore_version(spark: SparkSession, base_dir: str, version: int = 100) -> DataFrame:
    """Changes that return the current table to ``version``."""
    return V.restore_changes(read_table(spark, base_dir, "expense_log"), version)


def run_log_change(spark: SparkSession, log: DataFrame, changes: DataFrame, op: str, out_dir: str,
                   batch_id: int = -1) -> str:
    """Append ``changes`` (expense_id + values) to the log as one new version.

    Writes the new log entries to ``out_dir``; earlier versions are untouched
    and remain readable with :func:`ledgerflow.operators.versioned.as_of`.
    """
    stats = log.agg(F.max("commit_version").alias("v"), F.max("change_id").alias("c")).first()
    entries = V.as_changes(changes, op, int(stats["v"] or 0) + 1, int(stats["c"] or 0), batch_id)
    entries.write.mode("errorifexists").parquet(out_dir)
    return out_dir


def merged_expenses(landing: DataFrame, log: DataFrame) -> DataFrame:
    """The versioned table after merging the accepted landed rows, with the load batch and landing time of changed ones."""
    source = silver(LD.bronze(landing)).select("expense_id", *V.ROW_COLUMNS, "load_batch", "landed_at")
    return V.merge_newer(log, source)


def merge_landed_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The versioned expense table with all landed files merged as its next version."""
    merged = merged_expenses(read_table(spark, base_dir, "expense_landing"), read_table(spark, base_dir, "expense_log"))
    return merged.drop("load_batch", "landed_at")


def stored_log(spark: SparkSession, base_dir: str, log_root: str) -> DataFrame:
    """The delivered change log with the versions that ``run_landed_merge`` has added under ``log_root``."""
    log, added = read_table(spark, base_dir, "expense_log"), PartFolder(spark, log_root).read()
    return log if added is None else log.unionByName(added)


def run_landed_merge(spark: SparkSession, base_dir: str, log_root: str, quarantine_dir: str) -> int:
    """Merge the landed files and append what changed as one new version; returns the current version.

    Records that break the schema go to ``quarantine_dir``, a new folder, with
    the reason.  Earlier versions stay readable through ``stored_log``.
    Merging the same files again adds no version.  Changes carry the time their
    data landed, so a file that lands while the merge runs still counts as newer.
    """
    landing, log = read_table(spark, base_dir, "expense_landing"), stored_log(spark, base_dir, log_root)
    LD.quarantine(landing).write.mode("errorifexists").parquet(quarantine_dir)
    changed = cut_lineage(merged_expenses(landing, log).where("change <> 'none'"), "merged-expenses")
    version = V.latest_version(log)
    if changed.isEmpty():
        return version
    last_id = log.agg(F.max("change_id")).first()[0] or 0
    PartFolder(spark, log_root).write(f"v{version + 1:08d}", V.as_changes(
        changed, F.col("change"), version + 1, last_id, F.col("load_batch"), F.col("landed_at")))
    return version + 1
