"""Publishing order messages (key, value) to the order topic.

With Kafka options the rows go to the broker through Spark's Kafka sink (the
connector must be on the classpath). Otherwise they are appended as Parquet
files with the topic's envelope columns, which ``order_stream_source`` reads
back as a stream. Offsets are then unique and increasing but not consecutive,
as in a compacted topic; they come from Spark's partition-local ids, so no task
numbers a whole topic partition.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schema import MESSAGE_SCHEMA

DEFAULT_TOPIC = "food-orders"


def _topic_end(spark: SparkSession, path: str) -> tuple[int, int, datetime.datetime | None]:
    """The first free offset, the number of partitions and the latest time of a topic in
    files."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return 0, 1, None
    rows = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    offset, partition, time = rows.agg(F.max("offset"), F.max("partition"), F.max("broker_ts")).first()
    return (0, 1, None) if offset is None else (offset + 1, partition + 1, time)


def write_topic(
    messages: DataFrame,
    topic: str = DEFAULT_TOPIC,
    kafka: dict[str, str] | None = None,
    path: str | None = None,
    partitions: int | None = None,
    first_offset: int | None = None,
) -> None:
    """Publishes ``(key, value)`` rows to ``topic``.

    Messages appended to files continue after the highest offset and the latest time
    there, unless ``first_offset`` says where to start, and go by key to as many
    partitions as the topic has. Those that one task writes to a partition get
    consecutive offsets. One writer may append at a time.
    """
    if kafka is not None:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**kafka)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give kafka options or a path")
    free, existing, latest = _topic_end(messages.sparkSession, path)
    partition = F.pmod(F.xxhash64("key"), F.lit(partitions or existing)).cast("int")
    rows = messages.select("key", "value", partition.alias("partition"), F.monotonically_increasing_id().alias("_place"))
    rows = rows.sortWithinPartitions("partition", "_place").select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.lit(free if first_offset is None else first_offset) + F.monotonically_increasing_id()).alias("offset"),
        F.greatest(F.current_timestamp(), F.lit(latest).cast("timestamp") + F.expr("INTERVAL 1 SECOND")).alias("broker_ts"),
    )
    rows.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(path)
