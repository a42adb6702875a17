"""Shared helpers of the corpus operators: intermediate tables on shared storage
and a name for a computed column inside an expression."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import work_root

WHITE_SPACE = r"[ \t-\r]+"


class Workspace:
    """Intermediate tables of one run, written under ``spark.checkpoint.dir``.

    A written table cuts the lineage, survives lost executors and has a known
    size, so Spark broadcasts it only when it is small and can split skewed joins
    with it otherwise.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{work_root(spark).rstrip('/')}/corpus-runs/{name}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        self.written.add(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        jvm = self.spark.sparkContext._jvm
        for name in self.written.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(name)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use``
    reads it, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))
