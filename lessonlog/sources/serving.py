"""A small keyed serving store with atomic multi-table commits, on Parquet files.

Serving tables here are small (one row per day and province, one per topic
partition), while the commit must move several of them together: order totals
and the stream offsets they include either both advance or neither does.
Every commit writes a complete new version of all tables with ONE Spark job,
the tables side by side under a ``kind`` partition. Spark marks a finished
job with ``_SUCCESS``; a version without it is an aborted commit and is
ignored, and the next commit writes that version again. Readers use the
newest committed version, so they never see half a commit.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{12})$")


class SnapshotStore:
    """Versioned snapshots of named tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self._newest: int | None = None

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def committed_versions(self) -> list[int]:
        """Versions whose commit finished, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "v*/_SUCCESS"))
        names = [_VERSION.match(status.getPath().getParent().getName()) for status in done]
        return sorted(int(m.group(1)) for m in names if m)

    def latest(self) -> int | None:
        """The newest committed version.

        The folder is listed once. After that only the versions that follow the
        known one are looked for, so a commit costs the same after months.
        """
        fs, jvm = self._fs()
        if self._newest is None:
            versions = self.committed_versions()
            self._newest = versions[-1] if versions else None
        while self._newest is not None and fs.exists(
            jvm.org.apache.hadoop.fs.Path(self._version_path(self._newest + 1), "_SUCCESS")
        ):
            self._newest += 1
        return self._newest

    def read(self, kind: str, version: int | None = None) -> DataFrame:
        """Table ``kind`` as of ``version`` (default: newest committed); empty if none."""
        schema = self.schemas[kind]
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], schema)
        fs, jvm = self._fs()
        path = f"{self._version_path(version)}/kind={kind}"
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def commit(self, tables: dict[str, DataFrame], meta: dict[str, str] | None = None) -> int:
        """Write all ``tables`` as the next version in one job; returns the version number.

        Tables not given are carried over unchanged from the newest version.
        """
        latest = self.latest()
        version = (latest or 0) + 1
        frames = []
        for kind, schema in self.schemas.items():
            df = tables.get(kind)
            if df is None:
                df = self.read(kind, latest) if latest is not None else self.spark.createDataFrame([], schema)
            frames.append(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).withColumn("kind", F.lit(kind)))
        combined = frames[0]
        for f in frames[1:]:
            combined = combined.unionByName(f, allowMissingColumns=True)
        combined.write.mode("overwrite").partitionBy("kind").parquet(self._version_path(version))
        self._newest = version
        return version


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with rows of ``updates`` replacing those of equal keys (NULL equal to NULL)."""
    u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    cond = [current[k].eqNullSafe(u[f"_u_{k}"]) for k in keys]
    kept = current.join(u, cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))
