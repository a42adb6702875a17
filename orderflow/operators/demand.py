"""Forecast each district's daily orders four weeks ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import district, local_date

TEST_DAYS = 28
HISTORY_WEEKS = 8


def daily_orders(orders: DataFrame) -> DataFrame:
    """Orders per calendar date and district."""
    rows = orders.select(local_date("delivery_date").alias("delivery_date"), district("delivery_destination").alias("delivery_destination"))
    return rows.groupBy("delivery_date", "delivery_destination").agg(F.count(F.lit(1)).alias("orders"))


def district_demand_forecast(daily: DataFrame) -> DataFrame:
    """Forecast and actual orders for the last ``TEST_DAYS`` dates of ``daily`` (see
    :func:`daily_orders`), for every district with an earlier order.

    A district's level is its mean per day over the ``HISTORY_WEEKS`` before, of which a
    later week counts more. The weekday's share comes from all districts together, since
    one district has too few orders on a weekday to tell. Only orders from before the test
    dates are learned from, and days without orders count as 0.
    """
    last = daily.agg(F.max("delivery_date").alias("last")).select("last", F.date_sub("last", TEST_DAYS).alias("until"))
    past = daily.crossJoin(F.broadcast(last)).withColumn("age", F.datediff("until", "delivery_date"))
    known = past.filter("age >= 0")
    recent = known.filter(F.col("age") < 7 * HISTORY_WEEKS).withColumn("week", F.floor(F.col("age") / 7))

    weight = [0.85**week for week in range(HISTORY_WEEKS)]
    weighted = F.sum(F.element_at(F.array(*[F.lit(w) for w in weight]), F.col("week").cast("int") + 1) * F.col("orders"))
    levels = known.select("delivery_destination").distinct().join(
        recent.groupBy("delivery_destination").agg((weighted / (7 * sum(weight))).alias("level")), "delivery_destination", "left"
    )
    weekdays = recent.groupBy(F.dayofweek("delivery_date").alias("weekday")).agg(F.sum("orders").alias("held"))
    shares = weekdays.crossJoin(F.broadcast(weekdays.agg(F.sum("held").alias("all")))).select("weekday", (7 * F.col("held") / F.col("all")).alias("share"))

    dates = last.select(F.explode(F.sequence(F.date_add("until", 1), "last")).alias("delivery_date"))
    dates = dates.join(F.broadcast(shares), F.dayofweek("delivery_date") == F.col("weekday"), "left")
    rows = levels.crossJoin(F.broadcast(dates)).join(daily, ["delivery_date", "delivery_destination"], "left")
    return rows.select(
        "delivery_date",
        "delivery_destination",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        (F.coalesce("level", F.lit(0.0)) * F.coalesce("share", F.lit(0.0))).alias("forecast"),
    )
