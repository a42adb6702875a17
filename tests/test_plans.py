"""Physical plans: no Python in the hot path, the expected shuffles, pruned
scans and a broadcast where a side has a proven size bound."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from orderflow.operators import enrich
from orderflow.plans import batch
from orderflow.schema import DRAFT_SCHEMA

BATCH_JOBS = [
    "decode_orders", "reject_bad_orders", "pay_per_destination", "charge_per_day", "pay_per_category",
    "upsert_delivery_records", "index_new_documents", "duplicate_delivery_report", "geocode_orders",
    "fee_model_fit", "late_order_report", "consumer_lag", "search_documents", "publish_orders",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(getattr(batch, name)(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_totals_shuffle_twice_and_combine_map_side(spark, sf0001):
    text = plan_text(batch.pay_per_destination(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2
    assert re.search("partial_(try_)?sum", text)


def test_projection_reads_only_needed_columns(spark, sf0001):
    text = plan_text(batch.category_rows(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "key:" not in schema and "broker_ts" not in schema


def test_stop_offsets_are_broadcast(spark, sf0001):
    text = plan_text(batch.consumer_lag(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_hot_address_is_split_between_tasks(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {name: spark.conf.get(name) for name in conf}
    address = F.when(F.col("id") % 2 == 0, F.lit("a hot address")).otherwise(F.concat(F.lit("address "), F.col("id") % 100))
    values = {"delivery_id": F.sha2(F.col("id").cast("string"), 256), "delivery_destination": address}
    drafts = spark.range(0, 20_000, 1, 8).select(
        *[values.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in DRAFT_SCHEMA]
    )
    gazetteer = drafts.select(F.col("delivery_destination").alias("address"), F.lit(1).alias("rank"), F.lit(36.0).alias("lat"), F.lit(127.0).alias("lon"))
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        joined = enrich.geocode_orders(drafts, gazetteer)
        assert len(joined.collect()) == 20_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
