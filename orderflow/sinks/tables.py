"""File-backed output tables that a replayed micro-batch cannot corrupt.

Spark's Parquet writer cannot update rows in place, so every output is a folder
of ``batch_id=N`` partitions. Micro-batch N writes only its own partition, with
dynamic partition overwrite, so running batch N again after a failure replaces
exactly what its first attempt wrote. The writer stages a batch in a hidden
folder and moves it into place at commit, so readers never see half a batch.
Readers resolve the partitions into the table's current content:

* :class:`LatestByKey` keeps, per key, the row of the highest batch. It holds
  absolute totals, as an ``INSERT ... ON CONFLICT DO UPDATE`` table would.
* a plain :class:`BatchTable` keeps mergeable per-key candidates (see
  :mod:`orderflow.operators.detail`) that readers resolve.

Prior content (the detail rows or documents stored before the first run) is
written once as partition ``batch_id=-1`` when the table is created. A snapshot
(:meth:`BatchTable.compact`) stands in for all partitions up to its batch, so
reads do not grow with the number of batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_BATCH = -1


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return fs.exists(hadoop_path)


def _numbered_dirs(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The N of every ``<prefix>N`` folder directly under ``path`` (metadata
    only, no data read)."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    numbers = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                numbers.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return numbers


def completed_numbers(spark: SparkSession, path: str, prefix: str, complete: bool = True) -> list[int]:
    """The N of every ``<prefix>N`` folder under ``path`` that is marked as complete, or
    of all of them."""
    found = _numbered_dirs(spark, path, prefix)
    return [n for n in found if not complete or _exists(spark, os.path.join(path, f"{prefix}{n}", "_complete"))]


def mark_complete(spark: SparkSession, path: str) -> None:
    """Marks a folder as complete, in one step."""
    fs, marker = _fs(spark, os.path.join(path, "_complete"))
    fs.create(marker).close()


class BatchTable:
    """A folder of ``batch_id=N`` Parquet partitions with a fixed row schema."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def create(self, spark: SparkSession, initial: DataFrame | None = None) -> None:
        """Creates the table if absent, with ``initial`` rows as its prior content.
        Runs once, before any stream writes to it."""
        marker = os.path.join(self.path, "_created")
        if _exists(spark, marker):
            return
        rows = initial if initial is not None else spark.createDataFrame([], self.schema)
        self.write_batch(rows.select(*self.schema.fieldNames()), BASE_BATCH)
        spark.createDataFrame([(1,)], "created int").coalesce(1).write.mode("overwrite").parquet(marker)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Writes (or rewrites) the rows of one batch."""
        (
            rows.select(*self.schema.fieldNames())
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def stored_schema(self) -> T.StructType:
        """The row schema with the partition column."""
        return T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])

    def next_batch(self, spark: SparkSession) -> int:
        """The number after the newest batch."""
        return max(_numbered_dirs(spark, self.path, "batch_id="), default=BASE_BATCH) + 1

    def oldest_batch(self, spark: SparkSession) -> int:
        """The oldest stored batch, or the one for prior content if that is empty."""
        return min([BASE_BATCH, *_numbered_dirs(spark, self.path, "batch_id=")])

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether rows of this batch are stored."""
        return batch_id in _numbered_dirs(spark, self.path, "batch_id=")

    def newest_before(self, spark: SparkSession, batch_id: int) -> int:
        """The newest stored batch before ``batch_id``, or a number that none has."""
        older = [n for n in _numbered_dirs(spark, self.path, "batch_id=") if n < batch_id]
        return max(older, default=BASE_BATCH - 1)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch, as it was written."""
        rows = spark.read.schema(self.stored_schema()).parquet(self.path)
        return rows.filter(F.col("batch_id") == batch_id).drop("batch_id")

    def _snapshots(self) -> str:
        return os.path.join(self.path, "_snapshots")

    def latest_snapshot(self, spark: SparkSession) -> int | None:
        """The batch up to which the newest complete snapshot reaches."""
        done = [
            k
            for k in _numbered_dirs(spark, self._snapshots(), "upto=")
            if _exists(spark, os.path.join(self._snapshots(), f"upto={k}", "_SUCCESS"))
        ]
        return max(done) if done else None

    def batches(self, spark: SparkSession) -> DataFrame:
        """The stored rows with their ``batch_id``: the newest snapshot (its rows
        carry the batch it reaches) and the batches written after it. Partition
        pruning skips the batches the snapshot covers."""
        rows = spark.read.schema(self.stored_schema()).parquet(self.path).filter(F.col("batch_id").isNotNull())
        upto = self.latest_snapshot(spark)
        if upto is None:
            return rows
        snapshot = spark.read.schema(self.schema).parquet(os.path.join(self._snapshots(), f"upto={upto}"))
        return rows.filter(F.col("batch_id") > upto).unionByName(
            snapshot.withColumn("batch_id", F.lit(upto).cast("long"))
        )

    def compact(self, spark: SparkSession, resolve) -> int | None:
        """Writes the table's content up to its newest batch as a snapshot, so
        readers stop resolving every batch partition; returns that batch.

        ``resolve`` turns rows with ``batch_id`` into one row per key in the
        table's schema, with the same meaning as all those rows together. The
        batch partitions stay on disk; once a snapshot exists, readers skip
        them, and operators may remove them.
        """
        written = _numbered_dirs(spark, self.path, "batch_id=")
        if not written:
            return None
        upto = max(written)
        current = self.batches(spark).filter(F.col("batch_id") <= upto)
        target = os.path.join(self._snapshots(), f"upto={upto}")
        resolve(current).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(target)
        return upto


class LatestByKey(BatchTable):
    """Per key, the row of the highest batch: an upsert table of absolute
    values."""

    def __init__(self, path: str, schema: T.StructType, keys: list[str]):
        super().__init__(path, schema)
        self.keys = keys

    def resolve(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
        return latest.select(*self.keys, *[F.col("_row")[c].alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame:
        return self.resolve(self.batches(spark))

    def compact(self, spark: SparkSession, resolve=None) -> int | None:
        return super().compact(spark, resolve or self.resolve)
