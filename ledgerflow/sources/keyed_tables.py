"""Stored tables with one row per key, of which a merge rewrites only the parts that change.

A table is a plain Parquet folder, partitioned by period and a hash of the
key.  Spark's dynamic partition overwrite replaces single parts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.runtime import cut_lineage

PART = "_part"


class KeyedTable:
    """``keys`` must contain ``period``, so that a row never moves to another part.

    ``splits`` is the number of parts of a period, best chosen so that a part
    holds about a gigabyte.  It must stay the same for the life of a table.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], period: str, splits: int = 4):
        if period not in keys:
            raise ValueError(f"{period!r} is not one of the keys {list(keys)}")
        self.spark, self.root = spark, root.rstrip("/")
        split = F.pmod(F.xxhash64(*keys), F.lit(splits)).cast("string")
        self._part = F.concat_ws("_", F.coalesce(F.col(period).cast("string"), F.lit("none")), split)

    def _exists(self) -> bool:
        parts = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{PART}=*")
        found = parts.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(parts)
        return found is not None and len(found) > 0

    def _stored(self, parts: list[str] | None = None) -> DataFrame | None:
        if not self._exists():
            return None
        stored = self.spark.read.parquet(self.root)
        return stored if parts is None else stored.where(F.col(PART).isin(parts))

    def read(self) -> DataFrame | None:
        """All rows, or None before any are merged."""
        stored = self._stored()
        return None if stored is None else stored.drop(PART)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> int:
        """Replace the parts that ``rows`` touch by ``combine(stored rows of these parts, rows)``; returns how many changed.

        ``combine`` gets None if nothing is stored, and must return every
        stored key.  If anything is stored, the result is written to the checkpoint folder first, so
        no part is replaced before all are computed.  Parts whose rows stay the same are not
        written, so merging the same rows again changes nothing.
        """
        rows = cut_lineage(rows.withColumn(PART, self._part), "merge-input")
        # As many as there are parts, not rows.
        touched = [r[0] for r in rows.select(PART).distinct().collect()]
        stored = self._stored(touched)
        merged = combine(None if stored is None else stored.drop(PART), rows.drop(PART)).withColumn(PART, self._part)
        if stored is not None:
            merged = cut_lineage(merged, "merged-rows")
            changed = [r[0] for r in merged.exceptAll(stored.select(merged.columns)).select(PART).distinct().collect()]
            merged, touched = merged.where(F.col(PART).isin(changed)), changed
        if touched:
            (merged.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PART).parquet(self.root))
        return len(touched)
