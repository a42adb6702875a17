"""Column names and schemas shared by every order job.

The order topic carries JSON objects with eleven camelCase fields. Decoded rows use
snake_case names and carry the message's topic partition and offset (``seq``) so
that "last message wins" and "first message wins" can be decided without relying
on the order in which Spark happens to see rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven JSON field names of an order message, in the producer's order.
ORDER_FIELDS = [
    "deliveryId",
    "deliveryDate",
    "userId",
    "foodCategory",
    "foodPrice",
    "paymentMethod",
    "deliveryDistance",
    "deliveryDestination",
    "destinationLat",
    "destinationLon",
    "deliveryCharge",
]

# Fields that hold text; a number or boolean in them is read as its JSON text.
TEXT_FIELDS = ["deliveryId", "userId", "foodCategory", "paymentMethod", "deliveryDestination"]

# Decoded column for each JSON field, same order.
ORDER_COLUMNS = [
    "delivery_id",
    "delivery_date",
    "user_id",
    "food_category",
    "food_price",
    "payment_method",
    "delivery_distance",
    "delivery_destination",
    "destination_lat",
    "destination_lon",
    "delivery_charge",
]

# The ten columns that a repeated message replaces in the detail table.
DETAIL_VALUE_COLUMNS = ORDER_COLUMNS[1:]

# Raw topic rows, as a message broker hands them over.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("delivery_id", T.StringType()),
        T.StructField("delivery_date", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("food_category", T.StringType()),
        T.StructField("food_price", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("delivery_distance", T.DoubleType()),
        T.StructField("delivery_destination", T.StringType()),
        T.StructField("destination_lat", T.DoubleType()),
        T.StructField("destination_lon", T.DoubleType()),
        T.StructField("delivery_charge", T.IntegerType()),
    ]
)
DECODED_COLUMNS = DECODED_SCHEMA.fieldNames()

REJECT_COLUMNS = ["partition", "offset", "key", "value", "reason"]

# The keyed detail table: one row per delivery_id.
DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.StringType()),
        T.StructField("delivery_date", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("food_category", T.StringType()),
        T.StructField("food_price", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("delivery_distance", T.DoubleType()),
        T.StructField("delivery_destination", T.StringType()),
        T.StructField("destination_lat", T.DecimalType(17, 14)),
        T.StructField("destination_lon", T.DecimalType(17, 14)),
        T.StructField("delivery_charge", T.IntegerType()),
    ]
)
DETAIL_COLUMNS = DETAIL_SCHEMA.fieldNames()

# Stored search documents.
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("indexed_at", T.TimestampType()),
    ]
)

# Where an earlier run of the order stream stopped, per topic partition.
CHECKPOINT_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

DRAFT_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.StringType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("food_category", T.StringType()),
        T.StructField("food_price", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("delivery_distance", T.DoubleType()),
        T.StructField("delivery_destination", T.StringType()),
        T.StructField("base_charge", T.IntegerType()),
    ]
)

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# Money is summed exactly: each value is taken to 6 decimal places first.
AMOUNT_TYPE = T.DecimalType(28, 6)
TOTAL_TYPE = T.DecimalType(38, 6)
COORDINATE_TYPE = T.DecimalType(17, 14)

# Column width limits of the detail table, in characters.
TEXT_LIMITS = {
    "delivery_id": 255,
    "user_id": 255,
    "delivery_destination": 255,
    "food_category": 100,
    "payment_method": 100,
}
# Coordinates must fit decimal(17,14): magnitude below 1000.
COORDINATE_LIMIT = 1000.0

# Local time of the order producers: UTC+9, which has no daylight saving time.
LOCAL_OFFSET_MINUTES = 9 * 60
LOCAL_OFFSET_TEXT = "+0900"
