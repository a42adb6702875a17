"""Which messages of a topic have been seen, as ranges of offsets.

Offsets mostly follow one another, so the ranges of a topic are few, however many
messages it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
    ]
)
# Offsets are put in order within blocks of this many, so no task sorts a whole partition.
BLOCK_OFFSETS = 1 << 20


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of distinct messages as ranges without gaps. Ranges end with a block,
    so :func:`merged_ranges` may join them further."""
    rows = messages.select("topic", "partition", "offset", F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block"))
    place = F.row_number().over(Window.partitionBy("topic", "partition", "block").orderBy("offset"))
    runs = rows.withColumn("run", F.col("offset") - place).groupBy("topic", "partition", "block", "run")
    return runs.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).drop("block", "run")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap joined into one."""
    order = Window.partitionBy("topic", "partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("topic", "partition", "run")
    return merged.agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("run")


def outside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose offsets are in none of the ranges."""
    m, r = messages.alias("m"), ranges.alias("r")
    same = (F.col("m.topic") == F.col("r.topic")) & (F.col("m.partition") == F.col("r.partition"))
    return m.join(r, same & F.col("m.offset").between(F.col("r.first_offset"), F.col("r.last_offset")), "left_anti")


def copied_offsets(messages: DataFrame) -> DataFrame:
    """The topic, partition and offset of messages that occur more than once."""
    counted = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).drop("copies")


def distinct_messages(messages: DataFrame, copied: DataFrame) -> DataFrame:
    """Each message once, given its :func:`copied_offsets`. Only messages with copies are
    sorted and compared; the others stay where they were read."""
    m, c = messages.alias("m"), copied.alias("c")
    same = F.lit(True)
    for name in ("topic", "partition", "offset"):
        same = same & F.col(f"m.{name}").eqNullSafe(F.col(f"c.{name}"))
    once = m.join(c, same, "left_semi").dropDuplicates(["topic", "partition", "offset"])
    return m.join(c, same, "left_anti").unionByName(once)
