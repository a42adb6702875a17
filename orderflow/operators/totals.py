"""Exact running totals of the order stream, in batch form.

Three totals are kept over every decoded order (repeated ids and late orders all
count): price and charge per local date and district, charge per month and
weekday (pooled across years), and price per local date and food category. Each
money value is taken to decimal(28,6) before summing, so sums are exact.

Aggregates are plain ``groupBy().agg()``: Spark runs a partial aggregate before
the shuffle, so a hot key (one address can hold a tenth of all orders) is reduced
map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import (
    district,
    exact_amount,
    local_date,
    month_number,
    weekday_name,
)
from orderflow.operators.decode import CLASSIFIED_MESSAGES_SQL, DECODE_ORDERS_SQL
from orderflow.schema import TOTAL_TYPE

DESTINATION_KEY = ["delivery_date", "delivery_destination"]
WEEKDAY_KEY = ["month", "day"]
CATEGORY_KEY = ["delivery_date", "food_category"]

# Rows of one key are summed in blocks of this many consecutive offsets before a
# running total is taken, so no task ever sorts a whole key.
DEFAULT_BLOCK_OFFSETS = 1 << 16


def destination_rows(orders: DataFrame, *extra: str) -> DataFrame:
    """Each decoded order as (local date, district, decimal price, decimal charge).
    ``extra`` names input columns to carry along."""
    return orders.select(
        "partition",
        "seq",
        *extra,
        local_date("delivery_date").alias("delivery_date"),
        district("delivery_destination").alias("delivery_destination"),
        exact_amount("food_price").alias("food_price"),
        exact_amount("delivery_charge").alias("delivery_charge"),
    )


def weekday_rows(orders: DataFrame) -> DataFrame:
    """Each decoded order as (month, weekday name, decimal charge)."""
    return orders.select(
        "partition",
        "seq",
        month_number("delivery_date").alias("month"),
        weekday_name("delivery_date").alias("day"),
        exact_amount("delivery_charge").alias("delivery_charge"),
    )


def category_rows(orders: DataFrame) -> DataFrame:
    """Each decoded order as (local date, food category, decimal price)."""
    return orders.select(
        "partition",
        "seq",
        local_date("delivery_date").alias("delivery_date"),
        "food_category",
        exact_amount("food_price").alias("food_price"),
    )


def _total(column: Column | str, alias: str) -> Column:
    """An exact sum; null if it, or an amount in it, has more digits than the total's type
    holds (1e32 and more)."""
    value = F.col(column) if isinstance(column, str) else column
    total = F.when(F.count_if(value.isNull()) == 0, F.try_sum(value))
    return total.cast(TOTAL_TYPE).alias(alias)


def pay_per_destination(orders: DataFrame) -> DataFrame:
    """Exact price and charge totals per local date and district."""
    return (
        destination_rows(orders)
        .groupBy(*DESTINATION_KEY)
        .agg(
            _total("food_price", "total_food_price"),
            _total("delivery_charge", "total_delivery_charge"),
        )
    )


def charge_per_day(orders: DataFrame) -> DataFrame:
    """Exact charge total per month and weekday name; the key has no year, so at
    most 84 rows."""
    return (
        weekday_rows(orders)
        .groupBy(*WEEKDAY_KEY)
        .agg(_total("delivery_charge", "total_delivery_charge"))
    )


def pay_per_category(orders: DataFrame) -> DataFrame:
    """Exact price total per local date and food category (text compared exactly)."""
    return (
        category_rows(orders)
        .groupBy(*CATEGORY_KEY)
        .agg(_total("food_price", "total_food_price"))
    )


def running_totals(
    rows: DataFrame,
    keys: list[str],
    measures: dict[str, str],
    block_offsets: int = DEFAULT_BLOCK_OFFSETS,
) -> DataFrame:
    """Per row, the sum of each measure over all rows of its key up to and
    including this one, in the order ``seq`` then ``partition``.

    ``measures`` maps an input column to its output name. The order is cut into
    blocks of ``block_offsets`` consecutive ``seq`` values. A first aggregate
    gives each (key, block) its sum, and a window over those few rows gives the
    total before each block. A second window runs inside each (key, block) only.
    So a key with billions of rows (a month and weekday pools a 84th of all
    orders) is spread over many tasks, and each task sorts at most one block.
    """
    block = F.floor(F.col("seq") / F.lit(block_offsets))
    blocked = rows.withColumn("_block", block)
    part = keys + ["_block"]

    within = Window.partitionBy(*part).orderBy("seq", "partition").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = blocked.select(
        "partition",
        "seq",
        *part,
        *[F.sum(c).over(within).alias(f"_local_{c}") for c in measures],
    )
    block_sums = blocked.groupBy(*part).agg(*[F.sum(c).alias(c) for c in measures])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = block_sums.select(
        *part,
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in measures],
    )
    joined = local.join(carried, on=part, how="inner")
    return joined.select(
        "partition",
        "seq",
        *keys,
        *[
            (F.col(f"_before_{c}") + F.col(f"_local_{c}")).cast(TOTAL_TYPE).alias(out)
            for c, out in measures.items()
        ],
    )


def running_totals_destination(orders: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Per order, running price and charge totals of its date and district."""
    return running_totals(
        destination_rows(orders),
        DESTINATION_KEY,
        {"food_price": "running_food_price", "delivery_charge": "running_delivery_charge"},
        block_offsets,
    )


def running_totals_weekday(orders: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Per order, the running charge total of its month and weekday."""
    return running_totals(
        weekday_rows(orders),
        WEEKDAY_KEY,
        {"delivery_charge": "running_delivery_charge"},
        block_offsets,
    )


def running_totals_category(orders: DataFrame, block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """Per order, the running price total of its date and category."""
    return running_totals(
        category_rows(orders),
        CATEGORY_KEY,
        {"food_price": "running_food_price"},
        block_offsets,
    )


def totals_consistency_from_orders(orders: DataFrame) -> DataFrame:
    """The reconciliation of :func:`totals_consistency_check`, computed in one
    pass: one aggregate over the grouping sets (date, district) and (date,
    category), then the per-date sums of each set side by side."""
    rows = orders.select(
        local_date("delivery_date").alias("delivery_date"),
        district("delivery_destination").alias("delivery_destination"),
        "food_category",
        exact_amount("food_price").alias("food_price"),
        exact_amount("delivery_charge").alias("delivery_charge"),
    )
    both = rows.groupingSets(
        [["delivery_date", "delivery_destination"], ["delivery_date", "food_category"]],
        "delivery_date",
        "delivery_destination",
        "food_category",
    ).agg(
        F.sum("food_price").alias("p"),
        F.sum("delivery_charge").alias("c"),
        F.grouping_id().alias("_set"),
    )
    by_destination = F.col("_set") == 1
    zero = F.lit(0).cast(TOTAL_TYPE)
    per_date = both.groupBy("delivery_date").agg(
        F.coalesce(F.sum(F.when(by_destination, F.col("p"))).cast(TOTAL_TYPE), zero).alias("price_by_destination"),
        F.coalesce(F.sum(F.when(~by_destination, F.col("p"))).cast(TOTAL_TYPE), zero).alias("price_by_category"),
        F.coalesce(F.sum(F.when(by_destination, F.col("c"))).cast(TOTAL_TYPE), zero).alias("charge_by_destination"),
    )
    return per_date.withColumn(
        "price_difference", (F.col("price_by_destination") - F.col("price_by_category")).cast(TOTAL_TYPE)
    )


def totals_consistency_check(by_destination: DataFrame, by_category: DataFrame) -> DataFrame:
    """Reconcile the two price tables per local date; ``price_difference`` must be
    0 on every row. Takes the pay_per_destination and pay_per_category tables."""
    dest = by_destination.groupBy("delivery_date").agg(
        F.sum("total_food_price").alias("price_by_destination"),
        F.sum("total_delivery_charge").alias("charge_by_destination"),
    )
    cat = by_category.groupBy("delivery_date").agg(
        F.sum("total_food_price").alias("price_by_category")
    )
    zero = F.lit(0).cast(TOTAL_TYPE)
    joined = dest.join(cat, on="delivery_date", how="full_outer")
    price_dest = F.coalesce(F.col("price_by_destination").cast(TOTAL_TYPE), zero)
    price_cat = F.coalesce(F.col("price_by_category").cast(TOTAL_TYPE), zero)
    return joined.select(
        "delivery_date",
        price_dest.alias("price_by_destination"),
        price_cat.alias("price_by_category"),
        F.coalesce(F.col("charge_by_destination").cast(TOTAL_TYPE), zero).alias("charge_by_destination"),
        (price_dest - price_cat).cast(TOTAL_TYPE).alias("price_difference"),
    )


def totals_revised_after_resume(orders: DataFrame, processed_before_stop: str = "processed") -> DataFrame:
    """Date and district totals that changed after a restart.

    ``orders`` are decoded rows with a boolean column ``processed_before_stop``
    that marks the rows the first run had processed. Before and after totals come
    from one aggregate over the rows, not from two passes over the topic.
    """
    rows = destination_rows(orders, processed_before_stop)
    zero = F.lit(0).cast("decimal(28,6)")
    before = F.col(processed_before_stop)
    totals = rows.groupBy(*DESTINATION_KEY).agg(
        _total(F.when(before, F.col("food_price")).otherwise(zero), "before_food_price"),
        _total("food_price", "after_food_price"),
        _total(F.when(before, F.col("delivery_charge")).otherwise(zero), "before_delivery_charge"),
        _total("delivery_charge", "after_delivery_charge"),
    )
    return totals.filter(
        (F.col("before_food_price") != F.col("after_food_price"))
        | (F.col("before_delivery_charge") != F.col("after_delivery_charge"))
    )


# Reference SQL (DuckDB) over a view named order_messages, built on the decode
# reference; tests compare each query with its SQL.
ORDER_ROWS_SQL = f"""
SELECT "partition", seq,
       CAST(delivery_date AS DATE) AS delivery_date,
       regexp_extract(delivery_destination, '^ *([^ ]+) +([^ ]+)', 1) || ' '
           || regexp_extract(delivery_destination, '^ *([^ ]+) +([^ ]+)', 2) AS delivery_destination,
       CAST(month(delivery_date) AS INTEGER) AS month,
       lower(dayname(delivery_date)) AS day,
       food_category,
       CAST(food_price AS DECIMAL(28,6)) AS food_price,
       CAST(delivery_charge AS DECIMAL(28,6)) AS delivery_charge
FROM ({DECODE_ORDERS_SQL})
"""

DESTINATION_ROWS_SQL = f"""
SELECT "partition", seq, delivery_date, delivery_destination, food_price, delivery_charge FROM ({ORDER_ROWS_SQL})
"""

WEEKDAY_ROWS_SQL = f"""
SELECT "partition", seq, month, day, delivery_charge FROM ({ORDER_ROWS_SQL})
"""

CATEGORY_ROWS_SQL = f"""
SELECT "partition", seq, delivery_date, food_category, food_price FROM ({ORDER_ROWS_SQL})
"""

PAY_PER_DESTINATION_SQL = f"""
SELECT delivery_date, delivery_destination,
       CAST(sum(food_price) AS DECIMAL(38,6)) AS total_food_price,
       CAST(sum(delivery_charge) AS DECIMAL(38,6)) AS total_delivery_charge
FROM ({ORDER_ROWS_SQL}) GROUP BY delivery_date, delivery_destination
"""

CHARGE_PER_DAY_SQL = f"""
SELECT month, day, CAST(sum(delivery_charge) AS DECIMAL(38,6)) AS total_delivery_charge
FROM ({ORDER_ROWS_SQL}) GROUP BY month, day
"""

PAY_PER_CATEGORY_SQL = f"""
SELECT delivery_date, food_category, CAST(sum(food_price) AS DECIMAL(38,6)) AS total_food_price
FROM ({ORDER_ROWS_SQL}) GROUP BY delivery_date, food_category
"""

RUNNING_TOTALS_DESTINATION_SQL = f"""
SELECT "partition", seq, delivery_date, delivery_destination,
       CAST(sum(food_price) OVER w AS DECIMAL(38,6)) AS running_food_price,
       CAST(sum(delivery_charge) OVER w AS DECIMAL(38,6)) AS running_delivery_charge
FROM ({ORDER_ROWS_SQL})
WINDOW w AS (PARTITION BY delivery_date, delivery_destination ORDER BY seq, "partition"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_TOTALS_WEEKDAY_SQL = f"""
SELECT "partition", seq, month, day,
       CAST(sum(delivery_charge) OVER w AS DECIMAL(38,6)) AS running_delivery_charge
FROM ({ORDER_ROWS_SQL})
WINDOW w AS (PARTITION BY month, day ORDER BY seq, "partition"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_TOTALS_CATEGORY_SQL = f"""
SELECT "partition", seq, delivery_date, food_category,
       CAST(sum(food_price) OVER w AS DECIMAL(38,6)) AS running_food_price
FROM ({ORDER_ROWS_SQL})
WINDOW w AS (PARTITION BY delivery_date, food_category ORDER BY seq, "partition"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TOTALS_CONSISTENCY_CHECK_SQL = f"""
WITH d AS (SELECT delivery_date, sum(total_food_price) AS p, sum(total_delivery_charge) AS c
           FROM ({PAY_PER_DESTINATION_SQL}) GROUP BY delivery_date),
     k AS (SELECT delivery_date, sum(total_food_price) AS p FROM ({PAY_PER_CATEGORY_SQL}) GROUP BY delivery_date)
SELECT coalesce(d.delivery_date, k.delivery_date) AS delivery_date,
       CAST(coalesce(d.p, 0) AS DECIMAL(38,6)) AS price_by_destination,
       CAST(coalesce(k.p, 0) AS DECIMAL(38,6)) AS price_by_category,
       CAST(coalesce(d.c, 0) AS DECIMAL(38,6)) AS charge_by_destination,
       CAST(coalesce(d.p, 0) - coalesce(k.p, 0) AS DECIMAL(38,6)) AS price_difference
FROM d FULL OUTER JOIN k ON d.delivery_date = k.delivery_date
"""


TOTALS_REVISED_AFTER_RESUME_SQL = f"""
WITH v AS (
    SELECT c.*, coalesce(c."offset" < s.next_offset, false) AS processed
    FROM ({CLASSIFIED_MESSAGES_SQL}) c
    LEFT JOIN checkpoint_offsets s ON s.topic = c.topic AND CAST(s."partition" AS INTEGER) = c."partition"
    WHERE c.reason IS NULL
), r AS (
    SELECT CAST(delivery_date AS DATE) AS delivery_date,
           regexp_extract(delivery_destination, '^ *([^ ]+) +([^ ]+)', 1) || ' '
               || regexp_extract(delivery_destination, '^ *([^ ]+) +([^ ]+)', 2) AS delivery_destination,
           processed,
           CAST(food_price AS DECIMAL(28,6)) AS food_price,
           CAST(delivery_charge AS DECIMAL(28,6)) AS delivery_charge
    FROM v
), t AS (
    SELECT delivery_date, delivery_destination,
           CAST(sum(CASE WHEN processed THEN food_price ELSE 0 END) AS DECIMAL(38,6)) AS before_food_price,
           CAST(sum(food_price) AS DECIMAL(38,6)) AS after_food_price,
           CAST(sum(CASE WHEN processed THEN delivery_charge ELSE 0 END) AS DECIMAL(38,6)) AS before_delivery_charge,
           CAST(sum(delivery_charge) AS DECIMAL(38,6)) AS after_delivery_charge
    FROM r GROUP BY delivery_date, delivery_destination
)
SELECT * FROM t
WHERE before_food_price <> after_food_price OR before_delivery_charge <> after_delivery_charge
"""
