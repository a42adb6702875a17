"""The demand forecast against the simple rule that it has to match: the mean count on
the same weekday in the four weeks before."""

import datetime

import pytest
from pyspark.sql import functions as F

from orderflow.operators.demand import district_demand_forecast
from orderflow.plans import batch

DAY = datetime.timedelta(days=1)


def errors(daily, found):
    counts = {(r.delivery_date, r.delivery_destination): r.orders for r in daily}
    last = max(day for day, _ in counts)
    start = last - 27 * DAY
    places = {place for day, place in counts if day < start}
    assert {(r.delivery_date, r.delivery_destination) for r in found} == {(start + k * DAY, p) for k in range(28) for p in places}
    own = rule = 0.0
    for r in found:
        assert r.orders == counts.get((r.delivery_date, r.delivery_destination), 0) and 0 <= r.forecast < float("inf")
        same = [d for d in (start - k * DAY for k in range(1, 29)) if d.weekday() == r.delivery_date.weekday()]
        mean = sum(counts.get((d, r.delivery_destination), 0) for d in same) / 4
        own, rule = own + (r.forecast - r.orders) ** 2, rule + (mean - r.orders) ** 2
    return own, rule


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_forecast_is_as_good_as_the_simple_rule(spark, request, table):
    folder = request.getfixturevalue(table)
    own, rule = errors(batch.daily_orders(spark, folder).collect(), batch.district_demand_forecast(spark, folder).collect())
    assert own <= 1.05 * rule


def test_test_period_is_not_learned_from(spark):
    first = datetime.date(2026, 1, 1)
    rows = [(first + k * DAY, place, 3 + k % 7) for k in range(100) for place in ("a b", "c d") if place == "a b" or k % 3]
    daily = spark.createDataFrame(rows, "delivery_date date, delivery_destination string, orders long")
    changed = daily.withColumn("orders", F.when(F.col("delivery_date") >= F.lit(first + 72 * DAY), 1000).otherwise(F.col("orders")))
    forecasts = lambda rows: {tuple(r)[:2]: r.forecast for r in district_demand_forecast(rows).collect()}
    assert forecasts(daily) == pytest.approx(forecasts(changed)) and len(forecasts(daily)) == 56
    assert district_demand_forecast(daily.limit(0)).count() == 0
