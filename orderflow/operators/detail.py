"""The keyed detail table: one row per order id, the latest message wins.

An order id can be sent more than once. "Latest" is decided by arrival, not by
order time: the highest offset when all of an id's messages sit in one topic
partition; when they span partitions, the latest broker time, then the highest
partition. "Earliest" (used by create-only indexing) mirrors it.

Both choices are kept as *candidates* that merge associatively: per id, the
smallest and largest partition seen, the maximum (or minimum) of
``struct(seq, partition, broker_ts, payload)`` and of
``struct(broker_ts, partition, seq, payload)``. Merging candidates from any cut
of the input, in any order and any number of times, gives the same answer, so the
same code serves one batch, many micro-batches and replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import fixed_coordinate
from orderflow.operators.decode import VALID_MESSAGES_SQL
from orderflow.schema import DECODED_COLUMNS, DETAIL_COLUMNS, DETAIL_VALUE_COLUMNS

PAYLOAD_COLUMNS = [c for c in DECODED_COLUMNS if c not in ("partition", "seq", "delivery_id")]


def _payload_once(candidates: DataFrame) -> DataFrame:
    """Leaves out the second payload where both choices have the same one, as they do for
    nearly every order; it would double what is written."""
    same = F.col("by_time.payload").eqNullSafe(F.col("by_offset.payload"))
    payload = F.when(~same, F.col("by_time.payload"))
    return candidates.withColumn("by_time", F.col("by_time").withField("payload", payload))


def _both_payloads() -> Column:
    """``by_time`` with the payload that :func:`_payload_once` left out."""
    payload = F.coalesce("by_time.payload", "by_offset.payload")
    return F.col("by_time").withField("payload", payload)


def _orderings(payload: Column) -> tuple[Column, Column]:
    """A message as it compares by offset, and by broker time."""
    by_offset = F.struct(
        F.col("seq").alias("o_seq"),
        F.col("partition").alias("o_partition"),
        F.col("broker_ts").alias("o_broker_ts"),
        payload.alias("payload"),
    )
    by_time = F.struct(
        F.col("broker_ts").alias("t_broker_ts"),
        F.col("partition").alias("t_partition"),
        F.col("seq").alias("t_seq"),
        payload.alias("payload"),
    )
    return by_offset, by_time


def message_candidates(orders: DataFrame, latest: bool = True, payload: list[str] | None = None) -> DataFrame:
    """Per delivery_id, the mergeable candidate for its latest (or earliest)
    message. ``orders`` are decoded rows with ``broker_ts``."""
    pick = F.max if latest else F.min
    by_offset, by_time = _orderings(F.struct(*(payload or PAYLOAD_COLUMNS)))
    candidates = orders.groupBy("delivery_id").agg(
        F.min("partition").alias("min_partition"),
        F.max("partition").alias("max_partition"),
        pick(by_offset).alias("by_offset"),
        pick(by_time).alias("by_time"),
        F.count(F.lit(1)).alias("messages"),
    )
    return _payload_once(candidates)


def counted_messages(orders: DataFrame) -> DataFrame:
    """``orders`` dealt out and sorted by delivery_id, with the number of ``messages`` that
    their order has among them."""
    return orders.withColumn("messages", F.count(F.lit(1)).over(Window.partitionBy("delivery_id")))


def counted_candidates(counted: DataFrame, latest: bool = True) -> DataFrame:
    """:func:`message_candidates` of :func:`counted_messages`. Most orders have one message,
    which is their candidate as it stands; only the others are compared."""
    repeated = message_candidates(counted.filter(F.col("messages") > 1), latest)
    by_offset, by_time = _orderings(F.struct(*PAYLOAD_COLUMNS))
    payload = repeated.schema["by_time"].dataType["payload"].dataType
    single = counted.filter(F.col("messages") == 1).select(
        "delivery_id",
        F.col("partition").alias("min_partition"),
        F.col("partition").alias("max_partition"),
        by_offset.alias("by_offset"),
        by_time.withField("payload", F.lit(None).cast(payload)).alias("by_time"),
        "messages",
    )
    return single.unionByName(repeated)


def merge_candidates(candidates: DataFrame, latest: bool = True) -> DataFrame:
    """Merges candidate rows of the same ids (from several batches) into one."""
    pick = F.max if latest else F.min
    merged = candidates.withColumn("by_time", _both_payloads()).groupBy("delivery_id").agg(
        F.min("min_partition").alias("min_partition"),
        F.max("max_partition").alias("max_partition"),
        pick("by_offset").alias("by_offset"),
        pick("by_time").alias("by_time"),
        F.sum("messages").alias("messages"),
    )
    return _payload_once(merged)


def chosen() -> Column:
    """The winning message of a candidate row as a struct with ``partition``,
    ``seq``, ``broker_ts`` and the payload."""
    one_partition = F.col("min_partition") == F.col("max_partition")
    o = F.col("by_offset")
    t = _both_payloads()
    return F.when(
        one_partition,
        F.struct(
            o["o_partition"].alias("partition"),
            o["o_seq"].alias("seq"),
            o["o_broker_ts"].alias("broker_ts"),
            o["payload"].alias("payload"),
        ),
    ).otherwise(
        F.struct(
            t["t_partition"].alias("partition"),
            t["t_seq"].alias("seq"),
            t["t_broker_ts"].alias("broker_ts"),
            t["payload"].alias("payload"),
        )
    )


def chosen_messages(candidates: DataFrame) -> DataFrame:
    """Candidate rows resolved to decoded rows (with ``broker_ts`` and
    ``messages``)."""
    c = candidates.select("delivery_id", "messages", chosen().alias("_m"))
    return c.select(
        F.col("_m.partition").alias("partition"),
        F.col("_m.seq").alias("seq"),
        "delivery_id",
        "_m.payload.*",
        F.col("_m.broker_ts").alias("broker_ts"),
        "messages",
    )


def latest_messages(orders: DataFrame) -> DataFrame:
    """Each order id's latest valid message, as a decoded row."""
    return chosen_messages(message_candidates(orders, latest=True))


def earliest_messages(orders: DataFrame) -> DataFrame:
    """Each order id's earliest valid message, as a decoded row."""
    return chosen_messages(message_candidates(orders, latest=False))


def detail_rows(orders: DataFrame) -> DataFrame:
    """Decoded rows in the detail table's shape: coordinates as decimal(17,14)."""
    return orders.select(
        *[
            fixed_coordinate(c).alias(c) if c in ("destination_lat", "destination_lon") else F.col(c)
            for c in DETAIL_COLUMNS
        ]
    )


def upsert_delivery_records(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """The detail table after merging the decoded topic into it.

    Ids with a valid message take all ten value columns from their latest
    message; the other stored rows are kept unchanged. One full outer join on
    delivery_id does the merge, so the topic is decoded once. The result depends
    only on its inputs, so running the merge again changes nothing.
    """
    latest = detail_rows(latest_messages(orders)).select(
        "delivery_id", F.lit(True).alias("_new"), *[F.col(c).alias(f"_new_{c}") for c in DETAIL_VALUE_COLUMNS]
    )
    joined = latest.join(stored.select(*DETAIL_COLUMNS), on="delivery_id", how="full_outer")
    from_message = F.col("_new").isNotNull()
    return joined.select(
        "delivery_id",
        *[F.when(from_message, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in DETAIL_VALUE_COLUMNS],
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def delivery_merge_changes(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """What merging the topic does to each order id that has a valid message:
    ``insert``, ``update`` or ``unchanged``."""
    latest = detail_rows(latest_messages(orders))
    old = stored.select(
        "delivery_id", *[F.col(c).alias(f"_old_{c}") for c in DETAIL_VALUE_COLUMNS], F.lit(True).alias("_stored")
    )
    joined = latest.join(old, on="delivery_id", how="left")
    same = F.lit(True)
    for c in DETAIL_VALUE_COLUMNS:
        same = same & _same(F.col(c), F.col(f"_old_{c}"))
    action = (
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return joined.select("delivery_id", action.alias("action"))


def duplicate_delivery_report(orders: DataFrame) -> DataFrame:
    """Order ids sent more than once: message count, first and last arrival, and
    whether the later messages changed the order. One aggregate per id."""
    value_cols = [c for c in DECODED_COLUMNS if c not in ("partition", "seq")]
    row = F.struct(*value_cols)
    by_offset = F.struct(
        F.col("seq").alias("o_seq"),
        F.col("partition").alias("o_partition"),
        F.col("broker_ts").alias("o_broker_ts"),
        F.struct("food_price").alias("payload"),
    )
    by_time = F.struct(
        F.col("broker_ts").alias("t_broker_ts"),
        F.col("partition").alias("t_partition"),
        F.col("seq").alias("t_seq"),
        F.struct("food_price").alias("payload"),
    )
    agg = orders.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("partition").alias("min_partition"),
        F.max("partition").alias("max_partition"),
        F.min(by_offset).alias("_first_offset"),
        F.min(by_time).alias("_first_time"),
        F.max(by_offset).alias("_last_offset"),
        F.max(by_time).alias("_last_time"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    ).filter(F.col("messages") >= 2)
    first = agg.withColumnsRenamed({"_first_offset": "by_offset", "_first_time": "by_time"}).select(
        "*", chosen().alias("_first")
    ).drop("by_offset", "by_time")
    both = first.withColumnsRenamed({"_last_offset": "by_offset", "_last_time": "by_time"}).select(
        "*", chosen().alias("_last")
    )
    return both.select(
        "delivery_id",
        "messages",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.seq").alias("first_seq"),
        F.col("_last.seq").alias("last_seq"),
        F.col("_first.payload.food_price").alias("first_food_price"),
        F.col("_last.payload.food_price").alias("last_food_price"),
        (~_same(F.col("_lo"), F.col("_hi"))).alias("changed"),
    )


# Reference SQL (DuckDB) over views order_messages and delivery_records.
def _latest_sql(latest: bool) -> str:
    direction = "DESC" if latest else "ASC"
    return f"""
SELECT * EXCLUDE (pmin, pmax, messages_rank) FROM (
    SELECT v.*, count(*) OVER (PARTITION BY delivery_id) AS messages,
           row_number() OVER (PARTITION BY delivery_id ORDER BY
               CASE WHEN pmin = pmax THEN seq END {direction}, broker_ts {direction},
               "partition" {direction}, seq {direction}) AS messages_rank
    FROM (SELECT *, min("partition") OVER (PARTITION BY delivery_id) AS pmin,
                    max("partition") OVER (PARTITION BY delivery_id) AS pmax
          FROM ({VALID_MESSAGES_SQL})) v
) WHERE messages_rank = 1
"""


LATEST_MESSAGES_SQL = _latest_sql(True)
EARLIEST_MESSAGES_SQL = _latest_sql(False)

UPSERT_DELIVERY_RECORDS_SQL = f"""
WITH l AS (
    SELECT delivery_id, delivery_date, user_id, food_category, food_price, payment_method,
           delivery_distance, delivery_destination,
           CAST(destination_lat AS DECIMAL(17,14)) AS destination_lat,
           CAST(destination_lon AS DECIMAL(17,14)) AS destination_lon,
           delivery_charge
    FROM ({LATEST_MESSAGES_SQL})
)
SELECT * FROM l
UNION ALL
SELECT delivery_id, delivery_date, user_id, food_category, food_price, payment_method,
       delivery_distance, delivery_destination, destination_lat, destination_lon, delivery_charge
FROM delivery_records r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.delivery_id = r.delivery_id)
"""

DELIVERY_MERGE_CHANGES_SQL = f"""
WITH l AS (
    SELECT delivery_id, delivery_date, user_id, food_category, food_price, payment_method,
           delivery_distance, delivery_destination,
           CAST(destination_lat AS DECIMAL(17,14)) AS destination_lat,
           CAST(destination_lon AS DECIMAL(17,14)) AS destination_lon,
           delivery_charge
    FROM ({LATEST_MESSAGES_SQL})
)
SELECT l.delivery_id,
       CASE WHEN r.delivery_id IS NULL THEN 'insert'
            WHEN l.delivery_date IS NOT DISTINCT FROM r.delivery_date
             AND l.user_id IS NOT DISTINCT FROM r.user_id
             AND l.food_category IS NOT DISTINCT FROM r.food_category
             AND l.food_price IS NOT DISTINCT FROM r.food_price
             AND l.payment_method IS NOT DISTINCT FROM r.payment_method
             AND l.delivery_distance IS NOT DISTINCT FROM r.delivery_distance
             AND l.delivery_destination IS NOT DISTINCT FROM r.delivery_destination
             AND l.destination_lat IS NOT DISTINCT FROM r.destination_lat
             AND l.destination_lon IS NOT DISTINCT FROM r.destination_lon
             AND l.delivery_charge IS NOT DISTINCT FROM r.delivery_charge THEN 'unchanged'
            ELSE 'update' END AS action
FROM l LEFT JOIN delivery_records r ON r.delivery_id = l.delivery_id
"""


DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH f AS ({EARLIEST_MESSAGES_SQL}),
     l AS ({LATEST_MESSAGES_SQL}),
     d AS (
        SELECT delivery_id, count(DISTINCT (delivery_date, user_id, food_category, food_price, payment_method,
               delivery_distance, delivery_destination, destination_lat, destination_lon, delivery_charge)) AS variants
        FROM ({VALID_MESSAGES_SQL}) GROUP BY delivery_id
     )
SELECT f.delivery_id, f.messages, f."partition" AS first_partition, f.seq AS first_seq, l.seq AS last_seq,
       f.food_price AS first_food_price, l.food_price AS last_food_price, d.variants > 1 AS changed
FROM f JOIN l USING (delivery_id) JOIN d USING (delivery_id)
WHERE f.messages >= 2
"""
