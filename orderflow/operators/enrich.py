"""From order drafts to topic messages: geocode, price the delivery, publish.

Coordinates come from a gazetteer table of geocoder candidates per exact address
text; the first (lowest-rank) candidate wins. The gazetteer grows with the
number of addresses, not with orders, but it is not assumed small: the join is a
plain equi-join with the reduced gazetteer, which is written first. Spark
broadcasts it only when its size is under the broadcast threshold. Otherwise
adaptive execution splits the hot address (one address can hold a tenth of all
orders), which it can't do with an aggregate between the shuffle and the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import delivery_fee, local_wall_time, wire_timestamp
from orderflow.schema import DRAFT_SCHEMA
from orderflow.session import stored

JSON_OPTIONS = {"ignoreNullFields": "false"}


def first_candidates(gazetteer: DataFrame) -> DataFrame:
    """Per address, the coordinates of its lowest-rank candidate. Exact copies of
    candidate rows do not matter."""
    return gazetteer.groupBy("address").agg(
        F.min_by(F.struct("lat", "lon"), "rank").alias("_first")
    ).select("address", F.col("_first.lat").alias("lat"), F.col("_first.lon").alias("lon"))


def geocode_orders(drafts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Drafts with the lat and lon of their exact address's first candidate;
    drafts whose address has no candidate are left out."""
    coords = stored(first_candidates(gazetteer), "first_candidates")
    return drafts.join(
        coords, drafts["delivery_destination"] == coords["address"], "inner"
    ).select(*DRAFT_SCHEMA.fieldNames(), "lat", "lon")


def ungeocoded_addresses(drafts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Draft addresses with no geocoder candidate, and how many drafts each
    would lose. Counted per address before the anti-join, so the hot address is
    one row by then."""
    per_address = drafts.groupBy("delivery_destination").agg(F.count(F.lit(1)).alias("drafts"))
    known = gazetteer.select(F.col("address").alias("delivery_destination")).distinct()
    return per_address.join(known, on="delivery_destination", how="left_anti")


def order_message_value(
    delivery_id,
    local_time,
    user_id,
    food_category,
    food_price,
    payment_method,
    delivery_distance,
    delivery_destination,
    lat_text,
    lon_text,
    delivery_charge,
):
    """The JSON text of an order message in the producers' field order."""
    return F.to_json(
        F.struct(
            delivery_id.alias("deliveryId"),
            wire_timestamp(local_time).alias("deliveryDate"),
            user_id.alias("userId"),
            food_category.alias("foodCategory"),
            food_price.alias("foodPrice"),
            payment_method.alias("paymentMethod"),
            delivery_distance.alias("deliveryDistance"),
            delivery_destination.alias("deliveryDestination"),
            lat_text.alias("destinationLat"),
            lon_text.alias("destinationLon"),
            delivery_charge.alias("deliveryCharge"),
        ),
        JSON_OPTIONS,
    )


def order_producer_messages(drafts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Topic messages for geocoded drafts, keyed by order id.

    The order time is written as UTC+9 wall time with microseconds; the
    coordinates are quoted numbers, as a geocoder returns them; the charge is the
    base fee plus 500 won per km, rounded half-even to tens, written as a float.
    """
    geo = geocode_orders(drafts, gazetteer)
    c = F.col
    value = order_message_value(
        c("delivery_id"),
        local_wall_time(c("ordered_at")),
        c("user_id"),
        c("food_category"),
        c("food_price"),
        c("payment_method"),
        c("delivery_distance"),
        c("delivery_destination"),
        c("lat").cast("string"),
        c("lon").cast("string"),
        delivery_fee("base_charge", "delivery_distance").cast("double"),
    )
    return geo.select(c("delivery_id").alias("key"), value.alias("value"))


def publish_orders(records: DataFrame) -> DataFrame:
    """Stored detail rows as topic messages in the producers' wire format, keyed
    by order id; decoding them gives the rows back."""
    c = F.col
    value = order_message_value(
        c("delivery_id"),
        c("delivery_date"),
        c("user_id"),
        c("food_category"),
        c("food_price"),
        c("payment_method"),
        c("delivery_distance"),
        c("delivery_destination"),
        c("destination_lat").cast("string"),
        c("destination_lon").cast("string"),
        c("delivery_charge"),
    )
    return records.select(c("delivery_id").alias("key"), value.alias("value"))


# Reference SQL (DuckDB) over views order_drafts and gazetteer.
GEOCODE_ORDERS_SQL = """
WITH g AS (
    SELECT address, arg_min(lat, "rank") AS lat, arg_min(lon, "rank") AS lon
    FROM (SELECT DISTINCT * FROM gazetteer) GROUP BY address
)
SELECT d.delivery_id, d.ordered_at, d.user_id, d.food_category, d.food_price, d.payment_method,
       d.delivery_distance, d.delivery_destination, d.base_charge, g.lat, g.lon
FROM order_drafts d JOIN g ON g.address = d.delivery_destination
"""

UNGEOCODED_ADDRESSES_SQL = """
SELECT delivery_destination, count(*) AS drafts
FROM order_drafts d
WHERE NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.address = d.delivery_destination)
GROUP BY delivery_destination
"""
