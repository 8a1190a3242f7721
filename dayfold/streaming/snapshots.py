"""Versioned Parquet snapshots written from ``foreachBatch``, replay-safe.

Structured Streaming re-runs a micro-batch with the same batch id after a
failure. Each batch writes its tables under ``v=<batch id>`` (overwriting
any partial earlier attempt) and then appends a commit record; readers use
the highest committed version only. A replayed batch therefore rebuilds the
same version from the same predecessor, and a batch that already committed
is skipped, so the final tables are as if every batch ran exactly once.

A table format with transactional MERGE (Delta Lake, Iceberg) replaces this
on a cluster that has one; the commit log here keeps the jobs runnable with
plain Parquet.
"""

from __future__ import annotations

import os

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType(), False),
                               T.StructField("blocks", T.MapType(T.StringType(), T.ArrayType(T.LongType())))])


class SnapshotStore:
    """Tables of one streaming job, versioned by micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = os.path.join(root, "_commits")

    def committed_version(self) -> int | None:
        """The highest committed batch id, or None before the first commit."""
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(self.commits).agg(
                {"version": "max"}).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        value = rows[0][0] if rows else None
        return None if value is None else int(value)

    def path(self, table: str, version: int) -> str:
        return os.path.join(self.root, table, f"v={version}")

    def read_blocks(self, table: str, schema: T.StructType, version: int | None = None,
                    only: Collection[int] | None = None) -> DataFrame:
        """A committed version of ``table`` (the latest by default), or ``only`` some blocks of it.

        Empty before any commit. Each block is read from the last version that wrote it.
        """
        version = self.committed_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], schema)
        commits = self.spark.read.schema(_COMMIT_SCHEMA).json(self.commits).filter(F.col("version") <= version)
        latest = commits.select("version", F.explode(F.col("blocks")[table]).alias("block")).groupBy("block").agg(
            F.max("version").alias("version")).collect()
        paths = [os.path.join(self.path(table, r["version"]), f"block={r['block']}")
                 for r in latest if only is None or r["block"] in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write_blocks(self, table: str, version: int, df: DataFrame) -> None:
        """Write the rows of the blocks that changed; column ``block`` says where each belongs."""
        df.write.mode("overwrite").partitionBy("block").parquet(self.path(table, version))

    def commit(self, version: int, blocks: dict[str, Collection[int]]) -> None:
        """Make a version visible, with the blocks it wrote of each table."""
        written = {table: sorted(numbers) for table, numbers in blocks.items()}
        (self.spark.createDataFrame([(version, written)], _COMMIT_SCHEMA)
         .write.mode("append").json(self.commits))
