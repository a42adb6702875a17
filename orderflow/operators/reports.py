"""Monitoring reports over the order topic: lateness, consumer lag and the
effect of resent orders on the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import local_date, local_wall_time, wall_time_instant
from orderflow.operators.decode import VALID_MESSAGES_SQL
from orderflow.operators.detail import LATEST_MESSAGES_SQL, latest_messages
from orderflow.operators.totals import DESTINATION_KEY, destination_rows
from orderflow.schema import LOCAL_OFFSET_MINUTES, TOTAL_TYPE


def late_order_report(orders: DataFrame, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Per local order date: orders, how many reached the topic after that date
    had ended (in local time), and the longest delay in whole seconds."""
    arrived_local = local_wall_time("broker_ts", offset_minutes)
    delay_micros = F.unix_micros("broker_ts") - wall_time_instant("delivery_date", offset_minutes)
    delay_seconds = F.floor(delay_micros / F.lit(1_000_000)).cast("long")
    rows = orders.select(
        local_date("delivery_date").alias("delivery_date"),
        (local_date(arrived_local) > local_date("delivery_date")).alias("_late"),
        delay_seconds.alias("_delay"),
    )
    return rows.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_orders"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def consumer_lag(messages: DataFrame, stops: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages held, offset range, the committed
    position of the last run and how many messages still wait.

    ``stops`` has one row per topic partition (a size bounded by the partition
    count), so it is broadcast.
    """
    distinct = messages.select("topic", "partition", "offset").dropDuplicates()
    s = stops.select(
        F.col("topic").alias("_topic"),
        F.col("partition").cast("int").alias("_partition"),
        F.col("next_offset"),
    )
    joined = distinct.join(
        F.broadcast(s),
        (distinct["topic"] == s["_topic"]) & (distinct["partition"] == s["_partition"]),
        "left",
    )
    waiting = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return joined.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.max("next_offset").alias("next_offset"),
        F.count(F.when(waiting, F.lit(1))).alias("pending"),
    )


def double_counted_totals(orders: DataFrame) -> DataFrame:
    """Per date and district: price and order count over every message, against
    counting only each order's latest message."""
    raw = destination_rows(orders).groupBy(*DESTINATION_KEY).agg(
        F.sum("food_price").cast(TOTAL_TYPE).alias("raw_food_price"),
        F.count(F.lit(1)).alias("raw_orders"),
    )
    latest = destination_rows(latest_messages(orders)).groupBy(*DESTINATION_KEY).agg(
        F.sum("food_price").cast(TOTAL_TYPE).alias("latest_food_price"),
        F.count(F.lit(1)).alias("latest_orders"),
    )
    zero = F.lit(0).cast(TOTAL_TYPE)
    joined = raw.join(latest, on=DESTINATION_KEY, how="left")
    latest_price = F.coalesce(F.col("latest_food_price"), zero)
    return joined.select(
        *DESTINATION_KEY,
        "raw_food_price",
        latest_price.alias("latest_food_price"),
        (F.col("raw_food_price") - latest_price).cast(TOTAL_TYPE).alias("excess_food_price"),
        "raw_orders",
        F.coalesce(F.col("latest_orders"), F.lit(0).cast("long")).alias("latest_orders"),
    )


# Reference SQL (DuckDB) over views order_messages and checkpoint_offsets.
_DISTRICT_SQL = (
    "regexp_extract(delivery_destination, '^ *([^ ]+) +([^ ]+)', 1) || ' ' || "
    "regexp_extract(delivery_destination, '^ *([^ ]+) +([^ ]+)', 2)"
)

LATE_ORDER_REPORT_SQL = f"""
SELECT CAST(delivery_date AS DATE) AS delivery_date,
       count(*) AS orders,
       count(*) FILTER (WHERE CAST(timezone('UTC', broker_ts) + INTERVAL 9 HOUR AS DATE) > CAST(delivery_date AS DATE))
           AS late_orders,
       max(CAST(floor((epoch_us(timezone('UTC', broker_ts)) - epoch_us(delivery_date - INTERVAL 9 HOUR)) / 1000000.0)
           AS BIGINT)) AS max_delay_seconds
FROM ({VALID_MESSAGES_SQL}) GROUP BY 1
"""
CONSUMER_LAG_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM order_messages)
SELECT d."partition", count(*) AS messages, min(d."offset") AS first_offset, max(d."offset") AS last_offset,
       max(s.next_offset) AS next_offset,
       count(*) FILTER (WHERE s.next_offset IS NULL OR d."offset" >= s.next_offset) AS pending
FROM d LEFT JOIN checkpoint_offsets s ON s.topic = d.topic AND CAST(s."partition" AS INTEGER) = d."partition"
GROUP BY d."partition"
"""
DOUBLE_COUNTED_TOTALS_SQL = f"""
WITH raw AS (
    SELECT CAST(delivery_date AS DATE) AS delivery_date, {_DISTRICT_SQL} AS delivery_destination,
           CAST(sum(CAST(food_price AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS raw_food_price, count(*) AS raw_orders
    FROM ({VALID_MESSAGES_SQL}) GROUP BY 1, 2
), lat AS (
    SELECT CAST(delivery_date AS DATE) AS delivery_date, {_DISTRICT_SQL} AS delivery_destination,
           CAST(sum(CAST(food_price AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS latest_food_price, count(*) AS latest_orders
    FROM ({LATEST_MESSAGES_SQL}) GROUP BY 1, 2
)
SELECT raw.delivery_date, raw.delivery_destination, raw.raw_food_price,
       CAST(coalesce(lat.latest_food_price, 0) AS DECIMAL(38,6)) AS latest_food_price,
       CAST(raw.raw_food_price - coalesce(lat.latest_food_price, 0) AS DECIMAL(38,6)) AS excess_food_price,
       raw.raw_orders, coalesce(lat.latest_orders, 0) AS latest_orders
FROM raw LEFT JOIN lat USING (delivery_date, delivery_destination)
"""
