"""The delivery fee model: charge = intercept + per_km x distance, per district.

Fitted by ordinary least squares from population moments that Spark aggregates
map-side (count, means, variance and covariance), so a district of any size is
one small aggregate; the outlier check joins those few rows back to the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import district
from orderflow.operators.decode import DECODE_ORDERS_SQL

OUTLIER_SPREADS = 3.0


def _moments(orders: DataFrame) -> DataFrame:
    rows = orders.select(
        district("delivery_destination").alias("delivery_destination"),
        F.col("delivery_distance").alias("x"),
        F.col("delivery_charge").cast("double").alias("y"),
    )
    return rows.groupBy("delivery_destination").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("x").alias("_min_x"),
        F.max("x").alias("_max_x"),
        F.avg("x").alias("_mean_x"),
        F.avg("y").alias("_mean_y"),
        F.var_pop("x").alias("_var_x"),
        F.var_pop("y").alias("_var_y"),
        F.covar_pop("x", "y").alias("_cov_xy"),
    )


def _with_line(moments: DataFrame) -> DataFrame:
    has_line = F.col("_min_x") < F.col("_max_x")
    per_km = F.when(has_line, F.col("_cov_xy") / F.col("_var_x"))
    intercept = F.when(has_line, F.col("_mean_y") - per_km * F.col("_mean_x"))
    return moments.withColumn("per_km", per_km).withColumn("intercept", intercept)


def fee_model_fit(orders: DataFrame) -> DataFrame:
    """Per district: orders and the least-squares intercept and per-km rate; both
    null when the district has fewer than two distinct distances."""
    return _with_line(_moments(orders)).select("delivery_destination", "orders", "intercept", "per_km")


def charge_outliers(orders: DataFrame, spreads: float = OUTLIER_SPREADS) -> DataFrame:
    """Orders whose charge lies more than ``spreads`` root-mean-square residuals
    from their district's fee line.

    The mean squared residual of a least-squares line equals
    ``var(y) - cov(x, y)^2 / var(x)``, so it comes from the same aggregate as the
    line itself and the orders are joined to the per-district rows only once.
    """
    lines = _with_line(_moments(orders)).filter(F.col("per_km").isNotNull())
    mse = F.greatest(F.col("_var_y") - F.col("_cov_xy") * F.col("_cov_xy") / F.col("_var_x"), F.lit(0.0))
    fits = lines.select(
        F.col("delivery_destination").alias("_district"),
        "intercept",
        "per_km",
        F.sqrt(mse).alias("_spread"),
    )
    rows = orders.select(
        "partition",
        "seq",
        "delivery_id",
        district("delivery_destination").alias("_district"),
        "delivery_charge",
        "delivery_distance",
    )
    joined = rows.join(fits, on="_district", how="inner")
    expected = F.col("intercept") + F.col("per_km") * F.col("delivery_distance")
    residual = F.col("delivery_charge") - expected
    return joined.select(
        "partition",
        "seq",
        "delivery_id",
        F.col("_district").alias("delivery_destination"),
        "delivery_charge",
        expected.alias("expected_charge"),
        residual.alias("residual"),
        "_spread",
    ).filter(F.abs(F.col("residual")) > F.lit(spreads) * F.col("_spread")).drop("_spread")


# Reference SQL (DuckDB) over a view named order_messages.
_FEE_ROWS_SQL = f"""
SELECT "partition", seq, delivery_id, delivery_charge,
       regexp_extract(delivery_destination, '^ *([^ ]+) +([^ ]+)', 1) || ' '
           || regexp_extract(delivery_destination, '^ *([^ ]+) +([^ ]+)', 2) AS district,
       delivery_distance AS x, CAST(delivery_charge AS DOUBLE) AS y
FROM ({DECODE_ORDERS_SQL})
"""
FEE_MODEL_FIT_SQL = f"""
SELECT district AS delivery_destination, count(*) AS orders,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS per_km
FROM ({_FEE_ROWS_SQL}) GROUP BY district
"""
CHARGE_OUTLIERS_SQL = f"""
WITH r AS ({_FEE_ROWS_SQL}),
     f AS ({FEE_MODEL_FIT_SQL}),
     e AS (
        SELECT r.*, f.intercept + f.per_km * r.x AS expected_charge,
               r.delivery_charge - (f.intercept + f.per_km * r.x) AS residual
        FROM r JOIN f ON f.delivery_destination = r.district WHERE f.per_km IS NOT NULL
     ),
     s AS (SELECT district, sqrt(avg(residual * residual)) AS spread FROM e GROUP BY district)
SELECT e."partition", e.seq, e.delivery_id, e.district AS delivery_destination, e.delivery_charge,
       e.expected_charge, e.residual
FROM e JOIN s USING (district) WHERE abs(e.residual) > 3 * s.spread
"""
