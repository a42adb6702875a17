"""Laws between the total tables and the running totals."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderflow.plans import batch
from tests.compare import same_rows


def test_tables_agree_on_grand_totals(spark, odd):
    dest = batch.pay_per_destination(spark, odd).agg(
        F.sum("total_food_price").alias("p"), F.sum("total_delivery_charge").alias("c")
    ).first()
    day = batch.charge_per_day(spark, odd).agg(F.sum("total_delivery_charge")).first()[0]
    cat = batch.pay_per_category(spark, odd).agg(F.sum("total_food_price")).first()[0]
    assert dest.p == cat and dest.c == day


def _last_per_key(running, keys, measures):
    order = Window.partitionBy(*keys).orderBy(F.col("seq").desc(), F.col("partition").desc())
    return running.withColumn("_r", F.row_number().over(order)).filter("_r = 1").select(*keys, *measures)


def test_running_totals_end_at_the_aggregates(spark, odd):
    cases = [
        (batch.running_totals_destination, batch.pay_per_destination, ["delivery_date", "delivery_destination"],
         {"running_food_price": "total_food_price", "running_delivery_charge": "total_delivery_charge"}),
        (batch.running_totals_weekday, batch.charge_per_day, ["month", "day"],
         {"running_delivery_charge": "total_delivery_charge"}),
        (batch.running_totals_category, batch.pay_per_category, ["delivery_date", "food_category"],
         {"running_food_price": "total_food_price"}),
    ]
    for running_job, total_job, keys, measures in cases:
        last = _last_per_key(running_job(spark, odd), keys, list(measures))
        totals = total_job(spark, odd).select(*keys, *measures.values())
        assert same_rows(last.collect(), totals.collect()) == []


def test_reconciling_stored_tables_equals_the_single_pass(spark, odd):
    from orderflow.operators import decode, totals
    from orderflow.sources import tables

    orders = decode.decode_orders(tables.order_messages(spark, odd))
    from_tables = totals.totals_consistency_check(totals.pay_per_destination(orders), totals.pay_per_category(orders))
    assert same_rows(from_tables.collect(), totals.totals_consistency_from_orders(orders).collect()) == []
