"""Versioned snapshot tables on any Hadoop-compatible file system.

Each commit writes a complete new snapshot folder ``v=<n>`` next to the
earlier ones and never touches the folder being read, so a failed write
leaves the previous version current and earlier versions stay readable.
A version counts once Spark's ``_SUCCESS`` marker is in its folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _folders(self) -> list[tuple[int, bool]]:
        """(version, committed) of every version folder, committed or left by a failed write."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v="):
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((int(name[2:]), bool(done)))
        return sorted(out)

    def versions(self) -> list[int]:
        return [v for v, done in self._folders() if done]

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self.path(v))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number.

        The number also skips folders of writes that failed, so a retry never
        collides with leftovers and a reader never sees a partial version.
        """
        folders = self._folders()
        v = (folders[-1][0] if folders else 0) + 1
        df.write.mode("errorifexists").parquet(self.path(v))
        return v

    def commit_changed(self, df: DataFrame) -> int:
        """Commit ``df`` only if its rows differ from the current version's; the version that holds them."""
        current = self.read()
        if current is not None and set(df.columns) == set(current.columns):
            df = df.select(current.columns)
        if current is not None and df.exceptAll(current).isEmpty() and current.exceptAll(df).isEmpty():
            return self.current_version()
        return self.commit(df)


class PartFolder:
    """Append-only folder of named parts, each written once (e.g. one per micro-batch).

    A part is written to a fresh attempt folder ``<name>.<uuid>``; only
    attempts with Spark's ``_SUCCESS`` marker count, and a name that already
    has a completed attempt is not written again.  Replays after a failure
    therefore neither duplicate nor lose a part.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def completed(self) -> dict[str, str]:
        """Part name -> path of its first completed attempt."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        out: dict[str, str] = {}
        for status in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
            path = status.getPath()
            name = path.getName().split(".", 1)[0]
            if name not in out and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                out[name] = path.toString()
        return out

    def write(self, name: str, df: DataFrame) -> str:
        done = self.completed()
        if name in done:
            return done[name]
        path = f"{self.root}/{name}.{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.completed()[name]

    def read(self, names: list[str] | None = None) -> DataFrame | None:
        done = self.completed()
        paths = [p for n, p in sorted(done.items()) if names is None or n in names]
        return self.spark.read.parquet(*paths) if paths else None
