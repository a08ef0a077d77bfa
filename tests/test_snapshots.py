"""Snapshot tables and part folders survive leftovers of failed writes."""

from __future__ import annotations

import os
import tempfile

from ledgerflow.sources.snapshots import PartFolder, SnapshotTable


def test_snapshot_skips_incomplete_versions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    table = SnapshotTable(spark, root)
    assert table.read() is None
    assert table.commit(spark.range(3)) == 1
    # A write that died before its _SUCCESS marker leaves a folder behind.
    os.makedirs(f"{root}/v=00000002")
    open(f"{root}/v=00000002/part-00000-partial.parquet", "w").close()
    assert table.current_version() == 1
    assert table.read().count() == 3
    assert table.commit(spark.range(5)) == 3
    assert table.read().count() == 5 and table.read(1).count() == 3


def test_part_folder_writes_each_part_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/parts"
    parts = PartFolder(spark, root)
    os.makedirs(f"{root}/mb1.deadbeef")          # an attempt that never completed
    open(f"{root}/mb1.deadbeef/part-0.parquet", "w").close()
    assert parts.read() is None
    first = parts.write("mb1", spark.range(2))
    assert parts.write("mb1", spark.range(100)) == first     # a replay does not write again
    parts.write("mb2", spark.range(3))
    assert parts.read().count() == 5
    assert parts.read(["mb2"]).count() == 3
