"""Tables that batches keep current, in Parquet files that never change.

A batch is written below its own number, so a batch replayed after a failure
replaces its own output only.  :class:`BatchLog` keeps the rows of all batches;
a :class:`SnapshotTable` is written anew with each.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.tables import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so
    that later steps neither compute it again nor depend on its executors."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SnapshotTable:
    """A folder of numbered snapshots on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, version: int) -> str:
        return os.path.join(self.root, f"v{version:06d}")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), path

    def versions(self) -> list[int]:
        """Numbers of the complete snapshots (those with a success marker)."""
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS"
                )
                if fs.exists(marker):
                    found.append(int(name[1:]))
        return sorted(found)

    def latest(self) -> int | None:
        """The newest complete snapshot."""
        found = self.versions()
        return found[-1] if found else None

    def read(self, version: int | None = None) -> DataFrame:
        """A snapshot, by default the newest."""
        v = self.latest() if version is None else version
        if v is None:
            raise RuntimeError(f"no snapshot in {self.root}")
        return self.spark.read.parquet(self._path(v))

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as snapshot ``version`` (replacing a partial or
        replayed write of the same version only)."""
        df.write.mode("overwrite").parquet(self._path(version))

    def before(self, version: int) -> DataFrame | None:
        """The newest snapshot before ``version``; None if there is none."""
        earlier = [v for v in self.versions() if v < version]
        return self.read(earlier[-1]) if earlier else None

    def update(self, version: int, change: Callable[[DataFrame | None], DataFrame]) -> None:
        """Write ``change`` of the newest snapshot before ``version`` (None if
        there is none) as snapshot ``version``."""
        self.write(change(self.before(version)), version)

    def replace_keys(self, version: int, rows: DataFrame, changed: DataFrame) -> None:
        """Write a snapshot in which ``rows`` take the place of all rows whose
        key is in ``changed`` (distinct keys, under their column names)."""
        self.update(version, lambda before: rows if before is None else before.join(changed, changed.columns, "left_anti").select(rows.columns).unionByName(rows))


class BatchLog:
    """An append-only table written one folder per streaming batch.

    Batch ``b`` goes to ``batch=b``; a replayed batch replaces its own folder
    only, so every row is stored once.  Readers see the complete batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._table = SnapshotTable(spark, root)

    def batches(self) -> list[int]:
        """Numbers of the complete batch folders."""
        fs, root = self._table._fs()
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and name[6:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[6:]))
        return sorted(found)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store the rows of batch ``batch_id``."""
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"batch={batch_id}"))

    def read(self, after: int | None = None, upto: int | None = None) -> DataFrame | None:
        """Rows of the complete batches, optionally only those numbered above
        ``after`` or at most ``upto``; None when there are none."""
        chosen = [
            b for b in self.batches()
            if (after is None or b > after) and (upto is None or b <= upto)
        ]
        if not chosen:
            return None
        paths = [os.path.join(self.root, f"batch={b}") for b in chosen]
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths).drop("batch")
