"""Session settings and shared-storage helpers.

Work that must survive executor loss (lineage cuts, stream checkpoints,
intermediate tables) goes under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; it is read from the
session.  Only a local session without the setting gets a fresh private
folder, so unit tests and laptop runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  AQE re-plans joins at run time: a side whose
# shuffled size proves small becomes a broadcast, and skewed partitions of a
# join (for example the lines of one very large net-off group) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Stream state (for example every line id seen, kept without a watermark because lines
    # may arrive arbitrarily late) lives in RocksDB on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job-owned tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets a new private folder (set once per session); a cluster
    session without it is an error, because a machine-local folder would not
    survive the loss of that machine.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        root = conf.rstrip("/")
    else:
        jsc = spark.sparkContext._jsc.sc()
        current = jsc.getCheckpointDir()
        if current.isDefined():
            root = current.get().rsplit("/", 1)[0]
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="ledgerflow-")
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ABFS) so checkpoints survive executor loss")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared root and read it back.

    Used for results that several later stages read (keyed training rows,
    the hold-out split, model tables): they are computed once, a lost
    executor re-reads files instead of recomputing the upstream plan, and
    the re-read table carries file statistics for the optimizer.  (An RDD
    checkpoint would compute its input twice unless cached.)
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Whole rows that one task holds at most, if their keys are spread evenly.
ROWS_PER_TASK = 200_000


def partitions_for(rows: DataFrame) -> int:
    """Into how many partitions to shuffle whole ``rows`` of a table: the session's number, or more if there are many rows.

    With the session's number alone, the memory of each task would grow with the table until it spills.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_TASK))


def cut_lineage_by(df: DataFrame, column: str, name: str, buckets: int) -> DataFrame:
    """``cut_lineage`` into buckets of ``column``, so that joins and groups by it need no further shuffle.

    Fits wide rows that several steps add columns to.  The catalog knows the
    table only while it is being written; its files stay under the shared root.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    # Each task holds one bucket.  Unless several files may be open at once, Spark sorts whole rows by bucket before it writes them.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, max(2, int(before)))
    try:
        df.repartition(buckets, column).write.format("parquet").bucketBy(buckets, column).option("path", path).saveAsTable(table)
    finally:
        spark.conf.set(writers, before)
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return written
