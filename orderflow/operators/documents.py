"""Search documents for the order index.

A document is compact JSON with the nine order fields in a fixed order, then the
coordinates nested as ``location {lat, lon}``; null strings are written as
``null`` rather than left out. The index is create-only: a stored document is
never replaced, so each order id keeps the document of its earliest message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.columns import geo_point, timestamp_text
from orderflow.functions.decoding import local_text_time
from orderflow.operators.detail import earliest_messages, upsert_delivery_records

JSON_OPTIONS = {"ignoreNullFields": "false"}

# Field names of a search document, in order.
DOCUMENT_FIELDS = [
    "deliveryId",
    "deliveryDate",
    "userId",
    "foodCategory",
    "foodPrice",
    "paymentMethod",
    "deliveryDistance",
    "deliveryDestination",
    "deliveryCharge",
    "location",
]

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("deliveryId", T.StringType()),
        T.StructField("deliveryDate", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("foodCategory", T.StringType()),
        T.StructField("foodPrice", T.DoubleType()),
        T.StructField("paymentMethod", T.StringType()),
        T.StructField("deliveryDistance", T.DoubleType()),
        T.StructField("deliveryDestination", T.StringType()),
        T.StructField("deliveryCharge", T.LongType()),
        T.StructField(
            "location",
            T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]),
        ),
    ]
)

# Index mapping for a search engine: location is a geo point, deliveryDate a
# local date-time with a variable fraction.
INDEX_MAPPING = {
    "properties": {
        "deliveryId": {"type": "keyword"},
        "deliveryDate": {"type": "date", "format": "yyyy-MM-dd HH:mm:ss.SSS||yyyy-MM-dd HH:mm:ss.SS||yyyy-MM-dd HH:mm:ss.S"},
        "userId": {"type": "keyword"},
        "foodCategory": {"type": "keyword"},
        "foodPrice": {"type": "double"},
        "paymentMethod": {"type": "keyword"},
        "deliveryDistance": {"type": "double"},
        "deliveryDestination": {"type": "text"},
        "deliveryCharge": {"type": "integer"},
        "location": {"type": "geo_point"},
    }
}


def document() -> Column:
    """The JSON document of a decoded (or detail) row."""
    return F.to_json(
        F.struct(
            F.col("delivery_id").alias("deliveryId"),
            timestamp_text("delivery_date").alias("deliveryDate"),
            F.col("user_id").alias("userId"),
            F.col("food_category").alias("foodCategory"),
            F.col("food_price").alias("foodPrice"),
            F.col("payment_method").alias("paymentMethod"),
            F.col("delivery_distance").alias("deliveryDistance"),
            F.col("delivery_destination").alias("deliveryDestination"),
            F.col("delivery_charge").alias("deliveryCharge"),
            geo_point("destination_lat", "destination_lon").alias("location"),
        ),
        JSON_OPTIONS,
    )


def search_documents(orders: DataFrame) -> DataFrame:
    """One document per decoded row, none merged."""
    return orders.select(
        "partition", "seq", F.col("delivery_id").alias("doc_id"), document().alias("doc")
    )


def index_new_documents(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """The documents a create-only index adds: one per order id not yet stored,
    from the id's earliest valid message."""
    first = earliest_messages(orders)
    return first.join(
        stored.select(F.col("doc_id").alias("delivery_id")), on="delivery_id", how="left_anti"
    ).select(F.col("delivery_id").alias("doc_id"), document().alias("doc"))


def final_index(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """The index after create-only writes of the decoded topic: stored documents
    unchanged, plus new ones; ``indexed_at`` is null for new documents."""
    new = index_new_documents(orders, stored).withColumn("indexed_at", F.lit(None).cast("timestamp"))
    return stored.select("doc_id", "doc", "indexed_at").unionByName(new)


def reindex_from_records(records: DataFrame) -> DataFrame:
    """Documents rebuilt from the stored detail table, for a fresh index."""
    return records.select(F.col("delivery_id").alias("doc_id"), document().alias("doc"))


def parsed_document(doc: Column) -> Column:
    """A stored document parsed with the document schema."""
    return F.from_json(doc, DOCUMENT_SCHEMA)


def index_create_conflicts(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored documents whose id also arrives on the topic: how many messages,
    and whether the stored document equals the one its earliest message would
    create (compared as parsed JSON: field names count, their order doesn't)."""
    first = earliest_messages(orders).select(
        "delivery_id", "messages", F.from_json(document(), DOCUMENT_SCHEMA).alias("_new")
    )
    old = stored.select(
        F.col("doc_id").alias("delivery_id"),
        parsed_document(F.col("doc")).alias("_old"),
        F.sort_array(F.json_object_keys("doc")).alias("_keys"),
    )
    joined = first.join(old, on="delivery_id", how="inner")
    same = F.col("_old").eqNullSafe(F.col("_new")) & (
        F.col("_keys") == F.array(*[F.lit(k) for k in sorted(DOCUMENT_FIELDS)])
    )
    return joined.select(
        F.col("delivery_id").alias("doc_id"), "messages", F.coalesce(same, F.lit(False)).alias("same_as_stored")
    )


def truncate_to_millis(ts: Column) -> Column:
    """A timestamp_ntz cut to whole milliseconds (toward the past)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1000)), ts)


def index_detail_divergence(orders: DataFrame, stored_records: DataFrame, stored_index: DataFrame) -> DataFrame:
    """Orders whose final search document (first message) and final detail row
    (last message) disagree, with the number of differing fields."""
    index = final_index(orders, stored_index).select(
        F.col("doc_id").alias("delivery_id"), parsed_document(F.col("doc")).alias("d")
    )
    detail = upsert_delivery_records(stored_records, orders)
    joined = index.join(detail, on="delivery_id", how="inner")
    d = F.col("d")
    checks = [
        local_text_time(d["deliveryDate"]).eqNullSafe(truncate_to_millis(F.col("delivery_date"))),
        d["userId"].eqNullSafe(F.col("user_id")),
        d["foodCategory"].eqNullSafe(F.col("food_category")),
        d["foodPrice"].eqNullSafe(F.col("food_price")),
        d["paymentMethod"].eqNullSafe(F.col("payment_method")),
        d["deliveryDistance"].eqNullSafe(F.col("delivery_distance")),
        d["deliveryDestination"].eqNullSafe(F.col("delivery_destination")),
        d["deliveryCharge"].eqNullSafe(F.col("delivery_charge").cast("long")),
        d["location"]["lat"].try_cast("decimal(17,14)").eqNullSafe(F.col("destination_lat")),
        d["location"]["lon"].try_cast("decimal(17,14)").eqNullSafe(F.col("destination_lon")),
    ]
    differing = sum((F.when(c, F.lit(0)).otherwise(F.lit(1)) for c in checks), F.lit(0))
    return joined.select(
        "delivery_id",
        differing.cast("int").alias("differing_fields"),
        d["foodPrice"].alias("index_food_price"),
        F.col("food_price").alias("detail_food_price"),
    ).filter(F.col("differing_fields") > 0)
