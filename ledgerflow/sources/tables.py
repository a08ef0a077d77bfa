"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``base_dir`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the
    Parquet footer.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def lines_once(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per line_id, keeping ``columns`` (all when None).

    Re-delivered rows repeat their line_id with identical content, so the
    distinct projected rows are exactly one row per line.  ``distinct`` on
    the projected columns runs as a hash aggregate with map-side
    de-duplication and reads only those columns; ``dropDuplicates`` on a key
    would carry every other column in a sort-based aggregate.
    """
    return (lines.select(*columns) if columns else lines).distinct()


def training_once(training: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per row_id of the labelled training lines (copies are identical)."""
    return (training.select(*columns) if columns else training).distinct()


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet stream of table ``name`` landing under ``path`` (a file or a folder of files).

    The declared schema is given to the source, as streams require.  The
    path is matched as a glob so a single Parquet file and a folder of part
    files both work.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = path.rstrip("/")
    if target.endswith(".parquet"):
        target = target[:-1] + "[t]"
    return reader.parquet(target)
