"""Producer and publisher output decodes back to its source rows; estimates stay
within their stated error."""

import math

from pyspark.sql import functions as F

from orderflow.operators import approx, decode, enrich
from orderflow.plans import batch
from orderflow.schema import MESSAGE_SCHEMA
from orderflow.session import new_run_folder
from orderflow.sources import tables
from orderflow.streaming import jobs
from tests.compare import same_rows


def _as_topic(messages):
    return messages.select(
        "key",
        "value",
        F.lit("food-orders").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("broker_ts"),
    ).select([F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])


def test_published_records_decode_back(spark, sf0001):
    records = tables.delivery_records(spark, sf0001)
    topic = _as_topic(enrich.publish_orders(records))
    assert decode.reject_bad_orders(topic).count() == 0
    back = batch.detail.detail_rows(decode.decode_orders(topic)).collect()
    assert same_rows(back, records.collect()) == []


def test_producer_messages_decode(spark, sf0001):
    messages = batch.order_producer_job(spark, sf0001)
    geocoded = batch.geocode_orders(spark, sf0001)
    assert messages.count() == geocoded.count()
    decoded = decode.decode_orders(_as_topic(messages))
    assert decoded.count() == messages.count()
    fees = {r.delivery_id: r.delivery_charge for r in decoded.collect()}
    for r in geocoded.collect():
        # Half-even rounding to tens of the exact double value, as Python does it.
        assert fees[r.delivery_id] == int(round(r.base_charge + 500 * r.delivery_distance, -1))


def test_ungeocoded_and_geocoded_cover_drafts(spark, odd):
    lost = batch.ungeocoded_addresses(spark, odd).agg(F.sum("drafts")).first()[0] or 0
    assert lost + batch.geocode_orders(spark, odd).count() == tables.order_drafts(spark, odd).count()


def test_approximations_within_bounds(spark, sf001):
    orders = decode.decode_orders(tables.order_messages(spark, sf001))
    exact_sets = {}
    for r in orders.select("delivery_date", "delivery_destination", "user_id").collect():
        tokens = [t for t in r.delivery_destination.split(" ") if t]
        key = (r.delivery_date.date(), tokens[0] + " " + tokens[1])
        users = exact_sets.setdefault(key, set())
        if r.user_id is not None:
            users.add(r.user_id)
    exact = {k: len(v) for k, v in exact_sets.items()}
    est = {(r.delivery_date, r.delivery_destination): r.users for r in approx.approx_distinct_users(orders).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    n = orders.count()
    counts = {r.delivery_destination: r.c for r in orders.groupBy("delivery_destination").agg(F.count("*").alias("c")).collect()}
    top = {r.delivery_destination: r.orders for r in approx.approx_top_destinations(orders).collect()}
    assert all(c < 0.01 * n or a in top for a, c in counts.items())
    assert all(counts[a] >= 0.005 * n and abs(v - counts[a]) <= 0.001 * n for a, v in top.items())

    for r in approx.approx_price_quantiles(orders).collect():
        prices = sorted(x.food_price for x in orders.filter(F.col("food_category") == r.food_category).collect())
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in prices
            target = math.ceil(q * r.orders)
            assert sum(p < v for p in prices) < target + 0.01 * r.orders
            assert sum(p <= v for p in prices) >= target - 0.01 * r.orders


def test_written_topic_streams_back(spark, sf0001, tmp_path):
    from orderflow.sinks.topic import write_topic
    from orderflow.streaming import jobs

    messages = batch.order_producer_job(spark, sf0001)
    path = str(tmp_path / "topic")
    write_topic(messages, path=path, partitions=3)
    landed = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    assert landed.count() == messages.count()
    assert landed.select("partition", "offset").distinct().count() == messages.count()
    stream = jobs.order_stream_source(spark, path)
    assert stream.isStreaming and stream.columns == MESSAGE_SCHEMA.fieldNames()


def test_geocoding_joins_a_stream_of_drafts(spark, sf0001, tmp_path):
    from orderflow.schema import DRAFT_SCHEMA

    drafts_dir = str(tmp_path / "drafts")
    tables.order_drafts(spark, sf0001).repartition(3).write.parquet(drafts_dir)
    stream = spark.readStream.schema(DRAFT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(drafts_dir)
    geocoded = enrich.geocode_orders(stream, tables.gazetteer(spark, sf0001))
    assert geocoded.isStreaming
    out = str(tmp_path / "geocoded")
    q = (
        geocoded.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = spark.read.parquet(out).collect()
    assert same_rows(got, batch.geocode_orders(spark, sf0001).collect()) == []


def test_merging_the_topic_twice_changes_nothing(spark, odd):
    targets = jobs.OrderTargets(new_run_folder(spark, "test-merge"))
    orders, records = batch.decoded(spark, odd), tables.delivery_records(spark, odd)
    first = batch.merge_into_detail(spark, orders, records, targets).collect()
    assert same_rows(batch.merge_into_detail(spark, orders, records, targets).collect(), first) == []
