"""Decode raw order messages into typed rows, and set bad messages aside.

Each message is classified once: either it decodes into the eleven order columns
or it gets the first rejection reason that applies, in this order:

``malformed``      value null, not JSON, not a JSON object, or an object or array in a text field
``unknown_field``  a field other than the eleven order fields
``bad_number``     a number that is unparseable or not finite, or a charge outside int range
``bad_timestamp``  deliveryDate missing, null or unparseable
``bad_address``    destination missing, null or with fewer than two tokens
``missing_key``    deliveryId or foodCategory missing or null
``out_of_range``   text longer than its column, or a coordinate of magnitude 1000 or more

Rows that share topic, partition and offset are one message. Copies are removed
after decoding, on the narrow typed rows, so the shuffle carries far fewer bytes
than the raw JSON. The copies decode identically, so which one is kept does not
matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.decoding import (
    has_exactly,
    has_unknown_field,
    is_finite,
    last_values,
    local_order_time_from_parts,
    number_or_zero,
    order_time_parts,
    parse_fields,
    truncated_int,
)
from orderflow.functions.columns import has_district
from orderflow.schema import (
    COORDINATE_LIMIT,
    DECODED_COLUMNS,
    LOCAL_OFFSET_MINUTES,
    ORDER_FIELDS,
    REJECT_COLUMNS,
    TEXT_FIELDS,
    TEXT_LIMITS,
)

REASONS = [
    "malformed",
    "unknown_field",
    "bad_number",
    "bad_timestamp",
    "bad_address",
    "missing_key",
    "out_of_range",
]


_CLASSIFIED = {
    "topic", "partition", "offset", "key", "value", "broker_ts", "seq", "reason", *DECODED_COLUMNS
}


def classify_messages(
    messages: DataFrame, *extra: str, offset_minutes: int = LOCAL_OFFSET_MINUTES, ignore_unknown: bool = False
) -> DataFrame:
    """Every message row with its decoded columns and its rejection reason.

    Keeps the envelope (topic, partition, offset, key, value, broker_ts). The
    decoded columns are meaningful only where ``reason`` is null. Copies are not
    removed here. ``extra`` names further input columns to carry along. With
    ``ignore_unknown``, fields beyond the eleven are no fault.
    Order times become wall time at ``offset_minutes`` east of UTC (the
    producers' zone, UTC+9, has no daylight saving time).
    """
    envelope = ["topic", "partition", "offset", "key", "value", "broker_ts", *extra]
    texts = {
        "delivery_id": "deliveryId",
        "_date": "deliveryDate",
        "user_id": "userId",
        "food_category": "foodCategory",
        "food_price": "foodPrice",
        "payment_method": "paymentMethod",
        "delivery_distance": "deliveryDistance",
        "delivery_destination": "deliveryDestination",
        "destination_lat": "destinationLat",
        "destination_lon": "destinationLon",
        "_charge_number": "deliveryCharge",
    }
    numbers = ["food_price", "delivery_distance", "destination_lat", "destination_lon", "_charge_number"]

    # One projection per step. All in one would compile to a single Java method that is
    # too long for the JVM to optimise, and take several times as long.
    f = F.col("_fields")
    parsed = parse_fields(messages.select(*envelope), "value", TEXT_FIELDS).withColumn("_usual", has_exactly(f, ORDER_FIELDS))
    parsed = parsed.withColumn("_fields", F.when(F.col("_usual"), f).otherwise(last_values(f)))
    typed = parsed.select(
        *envelope,
        f.isNull().alias("_malformed"),
        (~F.col("_usual") & has_unknown_field(f, ORDER_FIELDS)).alias("_unknown"),
        *[f.getItem(field).alias(name) for name, field in texts.items()],
    )
    typed = typed.withColumns({name: number_or_zero(F.col(name)) for name in numbers})
    typed = typed.withColumns(order_time_parts(F.col("_date")))
    staged = typed.select(
        *envelope,
        "_malformed",
        "_unknown",
        F.col("offset").alias("seq"),
        "delivery_id",
        local_order_time_from_parts(offset_minutes).alias("delivery_date"),
        "user_id",
        "food_category",
        "food_price",
        "payment_method",
        "delivery_distance",
        "delivery_destination",
        "destination_lat",
        "destination_lon",
        "_charge_number",
        truncated_int(F.col("_charge_number")).alias("delivery_charge"),
    )

    numbers_ok = F.col("delivery_charge").isNotNull()
    for name in numbers:
        numbers_ok = numbers_ok & is_finite(F.col(name))
    too_long = F.lit(False)
    for column, limit in TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(column) > limit, F.lit(False))
    out_of_range = (
        too_long
        | (F.abs("destination_lat") >= COORDINATE_LIMIT)
        | (F.abs("destination_lon") >= COORDINATE_LIMIT)
    )
    destination = F.col("delivery_destination")
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(F.col("_unknown") & ~F.lit(ignore_unknown), F.lit("unknown_field"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(F.col("delivery_date").isNull(), F.lit("bad_timestamp"))
        .when(destination.isNull() | ~has_district(destination), F.lit("bad_address"))
        .when(F.col("delivery_id").isNull() | F.col("food_category").isNull(), F.lit("missing_key"))
        .when(out_of_range, F.lit("out_of_range"))
    )
    return staged.withColumn("reason", reason).drop("_malformed", "_unknown", "_charge_number")


def _distinct_classified(
    messages: DataFrame, columns: list[str], offset_minutes: int = LOCAL_OFFSET_MINUTES
) -> DataFrame:
    """Classified messages with ``columns`` and ``reason``, one row per message.

    The copies are dropped before filtering on ``reason``. Besides removing
    copies, this keeps the JSON parse single: a filter on a column computed from
    the parsed message would otherwise be pushed below the projection, and each
    reference to a field would parse the message again.
    """
    keep = ["topic", "partition", "offset"] + [c for c in columns if c not in ("topic", "partition", "offset")]
    extra = [c for c in columns if c not in _CLASSIFIED]
    return classify_messages(messages, *extra, offset_minutes=offset_minutes).select(
        *keep, "reason"
    ).dropDuplicates(["topic", "partition", "offset"])


def decoded_messages(
    messages: DataFrame, *extra: str, offset_minutes: int = LOCAL_OFFSET_MINUTES
) -> DataFrame:
    """Valid messages, one row per distinct message: the decoded columns plus
    ``topic`` and ``broker_ts``, which order messages across partitions, and the
    ``extra`` input columns."""
    columns = DECODED_COLUMNS + ["topic", "broker_ts", *extra]
    return (
        _distinct_classified(messages, columns, offset_minutes)
        .filter(F.col("reason").isNull())
        .select(*columns)
    )


def decode_orders(
    messages: DataFrame, on_error: str = "quarantine", offset_minutes: int = LOCAL_OFFSET_MINUTES
) -> DataFrame:
    """Typed order rows, one per distinct valid message.

    ``on_error="quarantine"`` leaves bad messages out (``reject_bad_orders`` lists
    them); ``on_error="fail"`` makes the job fail on the first bad message, as
    :func:`decode_orders_strict`.
    """
    if on_error == "fail":
        return decode_orders_strict(messages, offset_minutes)
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return decoded_messages(messages, offset_minutes=offset_minutes).select(*DECODED_COLUMNS)


def reject_bad_orders(messages: DataFrame) -> DataFrame:
    """The quarantine side table: one row per distinct rejected message, as
    stored, with the first reason that applies."""
    rejected = F.col("reason").isNotNull()
    narrow = classify_messages(messages).select(
        "topic",
        "partition",
        "offset",
        *[F.when(rejected, F.col(c)).alias(c) for c in ("key", "value")],  # valid messages move no text
        "reason",
    )
    return narrow.dropDuplicates(["topic", "partition", "offset"]).filter(rejected).select(*REJECT_COLUMNS)


def decode_orders_strict(messages: DataFrame, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Decode in fail-fast mode: the job fails on the first bad message.

    The check is computed where a message is read, before any shuffle, and a filter
    reads it, so it cannot be pruned away even when a caller reads none of the
    decoded columns. A failed job commits no output.
    """
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("bad order message ("),
                F.col("reason"),
                F.lit(") at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
            )
        ),
    ).otherwise(F.lit(True))
    return (
        classify_messages(messages, offset_minutes=offset_minutes)
        .select("topic", "offset", *DECODED_COLUMNS, guard.cast("boolean").alias("_valid"))
        .dropDuplicates(["topic", "partition", "offset"])
        .filter("_valid")
        .select(*DECODED_COLUMNS)
    )


def decode_error_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per topic partition and reason, with the offset range,
    for monitoring producer quality."""
    return (
        reject_bad_orders(messages)
        .groupBy("partition", "reason")
        .agg(
            F.count(F.lit(1)).alias("rejected"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


# Reference SQL (DuckDB) over a view named order_messages: every distinct message
# with its decoded columns and rejection reason, written independently of the
# Spark code above so that tests can compare the two.
CLASSIFIED_MESSAGES_SQL = r"""
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages
),
p AS (
    SELECT topic, "partition", "offset", key, value, broker_ts,
           CASE WHEN json_valid(value) THEN
               CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM m
),
f AS (
    SELECT *,
        json_extract_string(j, '$.deliveryId') AS t_id,
        json_extract_string(j, '$.deliveryDate') AS t_date,
        json_extract_string(j, '$.userId') AS t_user,
        json_extract_string(j, '$.foodCategory') AS t_cat,
        json_extract_string(j, '$.foodPrice') AS t_price,
        json_extract_string(j, '$.paymentMethod') AS t_pay,
        json_extract_string(j, '$.deliveryDistance') AS t_dist,
        json_extract_string(j, '$.deliveryDestination') AS t_dest,
        json_extract_string(j, '$.destinationLat') AS t_lat,
        json_extract_string(j, '$.destinationLon') AS t_lon,
        json_extract_string(j, '$.deliveryCharge') AS t_charge,
        CASE WHEN j IS NOT NULL THEN len(list_filter(json_keys(j), lambda k: k NOT IN (
            'deliveryId', 'deliveryDate', 'userId', 'foodCategory', 'foodPrice', 'paymentMethod',
            'deliveryDistance', 'deliveryDestination', 'destinationLat', 'destinationLon',
            'deliveryCharge'))) > 0 END AS unknown_field,
        replace(regexp_extract(json_extract_string(j, '$.deliveryDate'),
            '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', 1), ':', '') AS t_off
    FROM p
),
n AS (
    SELECT *,
        CASE WHEN t_price IS NULL THEN 0.0
             WHEN regexp_full_match(t_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_price AS DOUBLE) END AS n_price,
        CASE WHEN t_dist IS NULL THEN 0.0
             WHEN regexp_full_match(t_dist, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_dist AS DOUBLE) END AS n_dist,
        CASE WHEN t_lat IS NULL THEN 0.0
             WHEN regexp_full_match(t_lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_lat AS DOUBLE) END AS n_lat,
        CASE WHEN t_lon IS NULL THEN 0.0
             WHEN regexp_full_match(t_lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_lon AS DOUBLE) END AS n_lon,
        CASE WHEN t_charge IS NULL THEN 0.0
             WHEN regexp_full_match(t_charge, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t_charge AS DOUBLE) END AS n_charge,
        CASE
            WHEN regexp_full_match(t_date,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
            THEN try_strptime(substr(t_date, 1, 10) || ' ' || substr(t_date, 12, 8), '%Y-%m-%d %H:%M:%S')
                 + to_milliseconds(CAST(rpad(regexp_extract(t_date, '^.{19}\.([0-9]{1,3})', 1), 3, '0') AS BIGINT))
                 + to_minutes(CAST(540 - CASE WHEN t_off = 'Z' THEN 0 ELSE
                       (CASE WHEN starts_with(t_off, '-') THEN -1 ELSE 1 END)
                       * (CAST(substr(t_off, 2, 2) AS INTEGER) * 60
                          + CASE WHEN length(t_off) = 5 THEN CAST(substr(t_off, 4, 2) AS INTEGER) ELSE 0 END)
                   END AS BIGINT))
            WHEN regexp_full_match(t_date, '-?[0-9]{1,15}')
            THEN make_timestamp(CAST(t_date AS BIGINT) * 1000) + INTERVAL 9 HOUR
        END AS n_date
    FROM f
),
c AS (
    SELECT *,
        CASE WHEN n_charge >= -2147483648.0 AND n_charge < 2147483648.0
             THEN CAST(trunc(n_charge) AS INTEGER) END AS n_charge_int
    FROM n
)
SELECT topic, CAST("partition" AS INTEGER) AS "partition", "offset", key, value, broker_ts,
    "offset" AS seq,
    t_id AS delivery_id,
    n_date AS delivery_date,
    t_user AS user_id,
    t_cat AS food_category,
    n_price AS food_price,
    t_pay AS payment_method,
    n_dist AS delivery_distance,
    t_dest AS delivery_destination,
    n_lat AS destination_lat,
    n_lon AS destination_lon,
    n_charge_int AS delivery_charge,
    CASE
        WHEN j IS NULL THEN 'malformed'
        WHEN unknown_field THEN 'unknown_field'
        WHEN n_price IS NULL OR isnan(n_price) OR isinf(n_price)
          OR n_dist IS NULL OR isnan(n_dist) OR isinf(n_dist)
          OR n_lat IS NULL OR isnan(n_lat) OR isinf(n_lat)
          OR n_lon IS NULL OR isnan(n_lon) OR isinf(n_lon)
          OR n_charge IS NULL OR isnan(n_charge) OR isinf(n_charge)
          OR n_charge_int IS NULL THEN 'bad_number'
        WHEN n_date IS NULL THEN 'bad_timestamp'
        WHEN t_dest IS NULL OR NOT regexp_matches(t_dest, '^ *[^ ]+ +[^ ]') THEN 'bad_address'
        WHEN t_id IS NULL OR t_cat IS NULL THEN 'missing_key'
        WHEN coalesce(length(t_id) > 255, false) OR coalesce(length(t_user) > 255, false)
          OR coalesce(length(t_dest) > 255, false) OR coalesce(length(t_cat) > 100, false)
          OR coalesce(length(t_pay) > 100, false)
          OR abs(n_lat) >= 1000 OR abs(n_lon) >= 1000 THEN 'out_of_range'
    END AS reason
FROM c
"""

# Valid messages with topic and broker_ts.
VALID_MESSAGES_SQL = f"""
SELECT "partition", seq, delivery_id, delivery_date, user_id, food_category, food_price,
       payment_method, delivery_distance, delivery_destination, destination_lat, destination_lon,
       delivery_charge, topic, broker_ts
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NULL
"""

DECODE_ORDERS_SQL = f"""
SELECT "partition", seq, delivery_id, delivery_date, user_id, food_category, food_price,
       payment_method, delivery_distance, delivery_destination, destination_lat, destination_lon,
       delivery_charge
FROM ({VALID_MESSAGES_SQL})
"""

REJECT_BAD_ORDERS_SQL = f"""
SELECT "partition", "offset", key, value, reason
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

DECODE_ERROR_SUMMARY_SQL = f"""
SELECT "partition", reason, count(*) AS rejected, min("offset") AS first_offset, max("offset") AS last_offset
FROM ({REJECT_BAD_ORDERS_SQL})
GROUP BY "partition", reason
"""
