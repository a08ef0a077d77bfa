"""A versioned table kept as a change log: as-of reads, history, update, delete, restore.

Changes apply in (commit_version, change_id) order; op is compared trimmed
and lower-cased: insert, update and upsert set the key's row, delete removes
it, anything else is ignored.  The state of a key at version v is decided by
its last applying change with commit_version <= v, found with a grouped
``max_by`` (no sort of the log, no window over a key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SET_OPS = ["insert", "update", "upsert"]
ROW_COLUMNS = ["amount", "expense_type", "gl_account"]


def normalised(log: DataFrame) -> DataFrame:
    """Applying changes only, with ``op`` trimmed and lower-cased."""
    op = F.lower(F.trim(F.col("op")))
    return log.withColumn("op", op).filter(F.col("op").isin(*SET_OPS, "delete"))


def as_of(log: DataFrame, version: int | None = None) -> DataFrame:
    """Rows present at ``version`` (latest when None): expense_id, values, version."""
    ch = normalised(log)
    if version is not None:
        ch = ch.filter(F.col("commit_version") <= version)
    last = ch.groupBy("expense_id").agg(
        F.max_by(F.struct("op", *ROW_COLUMNS, "commit_version"), F.struct("commit_version", "change_id")).alias("c"))
    return last.filter(F.col("c.op") != "delete").select(
        "expense_id", *[F.col(f"c.{c}").alias(c) for c in ROW_COLUMNS], F.col("c.commit_version").alias("version"))


def history(log: DataFrame) -> DataFrame:
    """Per commit_version: changes, deletes, rows live after it, first and last commit time.

    A key's liveness changes only at versions where it has an applying
    change; the live count is a running sum of +1/-1 transitions over the
    (small) version table.  The per-key ``lag`` window is partitioned by key.
    """
    per_version = log.groupBy("commit_version").agg(
        F.count("*").alias("n_changes"),
        F.count(F.when(F.lower(F.trim(F.col("op"))) == "delete", 1)).alias("n_deletes"),
        F.min("committed_at").alias("first_commit"), F.max("committed_at").alias("last_commit"))
    state = (normalised(log).groupBy("expense_id", "commit_version")
             .agg(F.max_by("op", "change_id").alias("op"))
             .withColumn("live", (F.col("op") != "delete").cast("int")))
    prev = F.lag("live", 1, 0).over(Window.partitionBy("expense_id").orderBy("commit_version"))
    deltas = (state.withColumn("delta", F.col("live") - prev).filter(F.col("delta") != 0)
              .groupBy("commit_version").agg(F.sum("delta").alias("delta")))
    running = F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(
        Window.orderBy("commit_version").rowsBetween(Window.unboundedPreceding, 0))
    return (per_version.join(deltas, "commit_version", "left")
            .withColumn("live_rows", running.cast("bigint"))
            .select("commit_version", "n_changes", "n_deletes", "live_rows", "first_commit", "last_commit"))


def latest_version(log: DataFrame) -> int:
    """Largest commit_version of the log (0 when empty); one number collected by the Spark driver."""
    v = log.agg(F.max("commit_version")).first()[0]
    return int(v) if v is not None else 0


def update_where(log: DataFrame, predicate, assignments: dict) -> DataFrame:
    """Current rows with the assignments applied where ``predicate`` is true.

    Rows where it is false or unknown keep their values.  ``changed`` marks
    updated rows, whose version becomes the next version.
    """
    next_version = latest_version(log) + 1
    hit = F.coalesce(predicate, F.lit(False))
    out = as_of(log).withColumn("changed", hit)
    for col, value in assignments.items():
        out = out.withColumn(col, F.when(F.col("changed"), value).otherwise(F.col(col)))
    out = out.withColumn("version", F.when(F.col("changed"), F.lit(next_version).cast("bigint"))
                         .otherwise(F.col("version")))
    return out.select("expense_id", *ROW_COLUMNS, "changed", "version")


def delete_where(log: DataFrame, predicate) -> DataFrame:
    """Current rows where ``predicate`` is not true (false or unknown rows stay)."""
    cur = as_of(log)
    return cur.filter(~F.coalesce(predicate, F.lit(False)))


def restore_changes(log: DataFrame, version: int) -> DataFrame:
    """Changes that turn the current table back into the table as of ``version``."""
    a = as_of(log, version).select("expense_id", *[F.col(c).alias(f"a_{c}") for c in ROW_COLUMNS],
                                   F.lit(True).alias("in_a"))
    b = as_of(log).select("expense_id", *[F.col(c).alias(f"b_{c}") for c in ROW_COLUMNS],
                          F.lit(True).alias("in_b"))
    j = a.join(b, "expense_id", "full")
    same = F.lit(True)
    for c in ROW_COLUMNS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    in_a, in_b = F.coalesce("in_a", F.lit(False)), F.coalesce("in_b", F.lit(False))
    op = F.when(in_a & (~in_b | ~same), F.lit("upsert")).when(~in_a & in_b, F.lit("delete"))
    j = j.withColumn("op", op).filter(F.col("op").isNotNull())
    return j.select("expense_id", "op", *[F.when(F.col("op") == "upsert", F.col(f"a_{c}")).alias(c)
                                          for c in ROW_COLUMNS])


def merge_newer(log: DataFrame, source: DataFrame, at: str = "landed_at") -> DataFrame:
    """The current table after merging ``source`` (one row per expense_id), which never replaces newer data.

    A source row applies if its id has no change yet or if ``at`` is later
    than its last change, a deletion included.  ``change`` says what became of each row:
    'insert', 'update', or 'none' where nothing applies or all values are
    the same.  Changed rows have the next version.  Further source columns are added, null on other rows.
    """
    last = normalised(log).groupBy("expense_id").agg(
        F.max_by(F.struct("op", *ROW_COLUMNS, "commit_version", "committed_at"), F.struct("commit_version", "change_id")).alias("old"))
    more = [c for c in source.columns if c not in ("expense_id", *ROW_COLUMNS)]
    rows = last.join(source.select("expense_id", F.struct(*ROW_COLUMNS, *more).alias("new")), "expense_id", "full")
    live = F.coalesce(F.col("old.op") != "delete", F.lit(False))
    applies = F.col("new").isNotNull() & (F.col("old").isNull() | F.coalesce(F.col(f"new.{at}") > F.col("old.committed_at"), F.lit(False)))
    same = F.struct(*(F.col(f"old.{c}") for c in ROW_COLUMNS)).eqNullSafe(F.struct(*(F.col(f"new.{c}") for c in ROW_COLUMNS)))
    rows = rows.withColumn("change", F.when(applies & ~live, "insert").when(applies & ~same, "update").otherwise("none"))
    changed = F.col("change") != "none"
    return rows.where(live | changed).select(
        "expense_id", *(F.when(changed, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ROW_COLUMNS),
        F.when(changed, F.lit(latest_version(log) + 1).cast("bigint")).otherwise(F.col("old.commit_version")).alias("version"), "change",
        *(F.when(changed, F.col(f"new.{c}")).alias(c) for c in more))


def as_changes(rows: DataFrame, op: str | Column, version: int, first_change_id: int, batch_id: int | Column,
               committed_at: Column | None = None) -> DataFrame:
    """Rows (expense_id + values) as change-log entries of one new version, committed now unless told otherwise.

    Change ids are unique and larger than ``first_change_id`` (not
    contiguous): each partition numbers its own rows, so no single task
    numbers the whole change set.
    """
    ids = F.lit(first_change_id + 1) + F.monotonically_increasing_id()
    return rows.select(
        ids.cast("bigint").alias("change_id"), F.lit(version).cast("bigint").alias("commit_version"),
        (F.current_timestamp() if committed_at is None else committed_at).alias("committed_at"), F.lit(op).alias("op"), "expense_id",
        *[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in ROW_COLUMNS],
        F.lit(batch_id).cast("bigint").alias("batch_id"))
