"""Every version of each order, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import fixed_coordinate
from orderflow.schema import DETAIL_VALUE_COLUMNS


def order_history(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """The versions of each order: its row in ``stored``, then its messages in
    ``orders`` (decoded rows with ``broker_ts``) as they arrived.

    Arrival is decided as in the detail table: by offset, or, when an id spans
    partitions, by broker time, partition and offset. Neighbours that are equal in all
    values are one version. ``valid_from`` is the broker time of a version's first
    message, null if it begins with the stored row; ``valid_to`` is when the next
    version began, null for the last one. So the rows without ``valid_to`` are the
    merged detail table.
    """
    fixed = orders.withColumns({c: fixed_coordinate(c) for c in ("destination_lat", "destination_lon")})
    order = F.struct(*DETAIL_VALUE_COLUMNS).alias("order")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("broker_ts", "timestamp"), ("partition", "int"), ("seq", "long"))]
    rows = stored.select("delivery_id", *nothing, order).unionByName(
        fixed.select("delivery_id", "broker_ts", "partition", "seq", order)
    )
    every = Window.partitionBy("delivery_id")
    rows = rows.withColumn("spans", F.min("partition").over(every) != F.max("partition").over(every))
    place = [F.when(F.col("spans"), F.col(c)) for c in ("broker_ts", "partition")] + [F.col("seq")]
    arrived = every.orderBy(*[c.asc_nulls_first() for c in place])
    rows = rows.withColumn("before", F.lag("order").over(arrived))
    versions = rows.filter(F.col("before").isNull() | ~F.col("order").eqNullSafe(F.col("before")))
    return versions.select(
        "delivery_id",
        F.row_number().over(arrived).alias("version"),
        F.col("broker_ts").alias("valid_from"),
        F.lead("broker_ts").over(arrived).alias("valid_to"),
        "order.*",
    )
