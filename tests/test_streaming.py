"""The streaming order job against the batch jobs: the final tables must not
depend on how the topic is cut into micro-batches, on restarts or on replays."""

import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators import decode, detail, documents
from orderflow.plans import batch, streams
from orderflow.session import new_run_folder
from orderflow.sinks.tables import LatestByKey
from orderflow.sources import tables
from orderflow.streaming import jobs
from tests.compare import same_rows


def _run_sliced(spark, folder, slices):
    targets = jobs.OrderTargets(new_run_folder(spark, "test-sliced"))
    jobs.create_tables(spark, targets, tables.delivery_records(spark, folder), tables.indexed_documents(spark, folder))
    topic_dir = targets.path("_topic")
    messages = tables.order_messages(spark, folder)
    # Land the topic twice over, so every message also arrives as a late copy.
    streams.land_topic(messages, topic_dir, slices)
    streams.land_topic(messages, topic_dir, 1)

    source = jobs.order_stream_source(spark, topic_dir, max_files_per_trigger=1)
    jobs.run_until_caught_up(jobs.start_order_job(spark, source, targets, streams.CATCH_UP))
    return targets


@pytest.fixture(scope="module")
def sliced(spark, odd):
    return _run_sliced(spark, odd, 3)


def test_stream_totals_equal_batch(spark, odd, sliced):
    for name in jobs.TOTALS:
        expected = getattr(batch, name)(spark, odd).collect()
        assert same_rows(sliced.read_totals(spark, name).collect(), expected) == [], name


def test_stream_detail_and_index_equal_batch(spark, odd, sliced):
    assert same_rows(sliced.read_detail(spark).collect(), batch.upsert_delivery_records(spark, odd).collect()) == []
    messages = tables.order_messages(spark, odd)
    final = documents.final_index(decode.decoded_messages(messages), tables.indexed_documents(spark, odd))
    got = sliced.read_index(spark).select("doc_id", "doc").collect()
    assert same_rows(got, final.select("doc_id", "doc").collect()) == []


def test_quarantine_equals_rejects(spark, odd, sliced):
    assert same_rows(sliced.read_quarantine(spark).collect(), batch.reject_bad_orders(spark, odd).collect()) == []


def test_resume_equals_one_run(spark, odd):
    targets = streams.run_resumed_stream_job(spark, odd)
    for name in jobs.TOTALS:
        assert same_rows(targets.read_totals(spark, name).collect(), getattr(batch, name)(spark, odd).collect()) == []
    assert same_rows(targets.read_detail(spark).collect(), batch.upsert_delivery_records(spark, odd).collect()) == []


def test_replayed_batch_changes_nothing(spark):
    path = os.path.join(new_run_folder(spark, "test-replay"), "t")
    table = LatestByKey(path, jobs.WEEKDAY_TOTALS_SCHEMA, ["month", "day"])
    table.create(spark)
    first = spark.createDataFrame([(1, "monday", 5)], "month int, day string, v int").select(
        "month", "day", F.col("v").cast("decimal(38,6)").alias("total_delivery_charge")
    )
    table.write_batch(first, 0)
    before = table.read(spark).collect()
    table.write_batch(first, 0)
    assert table.read(spark).collect() == before
    second = first.withColumn("total_delivery_charge", F.lit(7).cast("decimal(38,6)"))
    table.write_batch(second, 1)
    assert [r.total_delivery_charge for r in table.read(spark).collect()] == [7]


def test_candidates_merge_in_any_cut(spark, odd):
    orders = decode.decoded_messages(tables.order_messages(spark, odd))
    left = orders.filter(F.col("seq") % 2 == 0)
    right = orders.filter(F.col("seq") % 2 == 1)
    merged = detail.merge_candidates(
        detail.message_candidates(left).unionByName(detail.message_candidates(right))
    )
    got = detail.chosen_messages(merged).drop("messages", "broker_ts").collect()
    expected = detail.latest_messages(orders).drop("messages", "broker_ts").collect()
    assert same_rows(got, expected) == []


def test_backfill_is_idempotent(spark, odd):
    first = streams.backfill_all_outputs(spark, odd).collect()
    again = streams.backfill_all_outputs(spark, odd).collect()
    assert same_rows(first, again) == []
    assert same_rows(first, batch.upsert_delivery_records(spark, odd).collect()) == []


def test_index_mapping_is_stored(spark, sliced):
    import json

    text = spark.read.text(sliced.path("delivery_index/_mapping")).first()[0]
    assert json.loads(text)["mappings"]["properties"]["location"] == {"type": "geo_point"}


def test_compaction_keeps_content_and_later_batches(spark, odd):
    targets = _run_sliced(spark, odd, 2)
    before = {
        "detail": targets.read_detail(spark).collect(),
        "index": targets.read_index(spark).collect(),
        **{name: targets.read_totals(spark, name).collect() for name in jobs.TOTALS},
    }
    jobs.compact_tables(spark, targets)
    assert targets.totals("pay_per_destination").latest_snapshot(spark) is not None
    assert same_rows(targets.read_detail(spark).collect(), before["detail"]) == []
    assert same_rows(targets.read_index(spark).collect(), before["index"]) == []
    for name in jobs.TOTALS:
        assert same_rows(targets.read_totals(spark, name).collect(), before[name]) == [], name

    # A batch written after the snapshot still wins over it.
    table = targets.totals("charge_per_day")
    newer = table.read(spark).limit(1).withColumn("total_delivery_charge", F.lit(1).cast("decimal(38,6)"))
    key = newer.select("month", "day").first()
    table.write_batch(newer, 10**6)
    got = table.read(spark).filter((F.col("month") == key.month) & (F.col("day") == key.day)).first()
    assert got.total_delivery_charge == 1


def test_continuous_job_follows_a_growing_topic(spark, odd):
    targets = jobs.OrderTargets(new_run_folder(spark, "test-continuous"))
    jobs.create_tables(spark, targets, tables.delivery_records(spark, odd), tables.indexed_documents(spark, odd))
    topic_dir = targets.path("_topic")
    messages = batch.mark_processed(tables.order_messages(spark, odd), tables.checkpoint_offsets(spark, odd))
    streams.land_topic(messages.filter("processed").drop("processed"), topic_dir)
    source = jobs.order_stream_source(spark, topic_dir)
    queries = jobs.start_order_job(spark, source, targets, {"processingTime": "1 second"})
    try:
        for q in queries:
            q.processAllAvailable()
        streams.land_topic(messages.filter("not processed").drop("processed"), topic_dir)
        for _ in range(2):
            for q in queries:
                q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for name in jobs.TOTALS:
        assert same_rows(targets.read_totals(spark, name).collect(), getattr(batch, name)(spark, odd).collect()) == []
    assert same_rows(targets.read_detail(spark).collect(), batch.upsert_delivery_records(spark, odd).collect()) == []
    assert same_rows(targets.read_quarantine(spark).collect(), batch.reject_bad_orders(spark, odd).collect()) == []


def test_backfill_writes_quarantine_and_totals(spark, odd):
    targets = jobs.OrderTargets(new_run_folder(spark, "test-backfill"))
    streams.backfill(
        spark,
        tables.order_messages(spark, odd),
        tables.delivery_records(spark, odd),
        tables.indexed_documents(spark, odd),
        targets,
    )
    assert same_rows(targets.read_quarantine(spark).collect(), batch.reject_bad_orders(spark, odd).collect()) == []
    for name in jobs.TOTALS:
        written = targets.read_totals(spark, name).collect()
        assert same_rows(written, getattr(batch, name)(spark, odd).collect()) == [], name


def test_backfill_replaces_what_the_job_wrote(spark, odd):
    targets = _run_sliced(spark, odd, 2)
    wrong = targets.read_totals(spark, "charge_per_day").withColumn("total_delivery_charge", F.lit(1).cast("decimal(38,6)"))
    targets.totals("charge_per_day").write_batch(wrong, 10**6)
    source = [tables.order_messages(spark, odd), tables.delivery_records(spark, odd), tables.indexed_documents(spark, odd)]
    for _ in range(2):
        rebuilt = streams.backfill(spark, *source, targets)
        assert same_rows(rebuilt.collect(), batch.upsert_delivery_records(spark, odd).collect()) == []
        assert same_rows(targets.read_quarantine(spark).collect(), batch.reject_bad_orders(spark, odd).collect()) == []
        for name in jobs.TOTALS:
            assert same_rows(targets.read_totals(spark, name).collect(), getattr(batch, name)(spark, odd).collect()) == [], name
