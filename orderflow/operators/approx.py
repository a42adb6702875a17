"""Approximate summaries of the decoded orders, with bounded error.

Each uses a mergeable sketch that Spark combines map-side: HyperLogLog for
distinct users, and a quantile summary for prices, so no group is ever gathered
whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import district, local_date

# Base-2 logarithm of the distinct-count sketch's registers: a standard error of
# about 1.2%. A sketch of few users lists them, so it is small and exact.
DISTINCT_USERS_LOG_REGISTERS = 13
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Share of orders above which a destination is reported: between the 0.5% that
# must be left out and the 1% that must be kept.
TOP_SHARE = 0.0075


def approx_distinct_users(orders: DataFrame, log_registers: int = DISTINCT_USERS_LOG_REGISTERS) -> DataFrame:
    """Per local date and district: exact order count and an estimate of the
    distinct non-null users."""
    rows = orders.select(
        local_date("delivery_date").alias("delivery_date"),
        district("delivery_destination").alias("delivery_destination"),
        "user_id",
    )
    return rows.groupBy("delivery_date", "delivery_destination").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)).alias("users"),
    )


def approx_price_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per food category: order count and the median, 90th and 99th percentile
    food price; each estimate is one of the category's prices."""
    q = F.percentile_approx("food_price", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("food_category").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select(
        "food_category",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_destinations(orders: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Destination addresses (full text) that take at least ``share`` of all
    orders, with their order counts.

    Counts per address are combined map-side, so the hot address costs one row
    per task; the total is a scalar subquery, so nothing passes through the
    driver.
    """
    total = orders.select(F.count(F.lit(1))).scalar()
    counts = orders.groupBy("delivery_destination").agg(F.count(F.lit(1)).alias("orders"))
    return counts.filter(F.col("orders") >= F.lit(share) * total)
