"""The stream job when its topic grows after a stop, and when it has lost its state.

What the job keeps must equal the batch jobs over all messages together."""

import os
import time
from pathlib import Path

import pytest

from orderflow.operators import decode, detail, documents, offsets
from orderflow.plans import streams
from orderflow.schema import REJECT_COLUMNS
from orderflow.sources import tables
from orderflow.streaming import jobs
from tests.compare import same_rows
from tests.conftest import message_frame


def all_messages(spark, folder):
    """Both parts of the topic; where they share an offset, the earlier part counts."""
    old, new = tables.order_messages(spark, folder), tables.order_messages_next(spark, folder)
    return old.unionByName(new.join(old, ["topic", "partition", "offset"], "left_anti"))


def outputs_equal_batch(spark, folder, targets, messages):
    messages = messages.persist()
    orders = decode.decoded_messages(messages).persist()
    for name, (aggregate, _, _) in jobs.TOTALS.items():
        assert same_rows(targets.read_totals(spark, name).collect(), aggregate(orders).collect()) == [], name
    merged = detail.upsert_delivery_records(tables.delivery_records(spark, folder), orders)
    assert same_rows(targets.read_detail(spark).collect(), merged.collect()) == []
    index = documents.final_index(orders, tables.indexed_documents(spark, folder)).select("doc_id", "doc")
    assert same_rows(targets.read_index(spark).select("doc_id", "doc").collect(), index.collect()) == []
    rejected = decode.reject_bad_orders(messages).select(*REJECT_COLUMNS)
    assert same_rows(targets.read_quarantine(spark).collect(), rejected.collect()) == []


@pytest.mark.parametrize("lose_state", [False, True])
def test_job_goes_on_with_new_messages(spark, odd, lose_state):
    targets = streams.run_with_next_messages(spark, odd, lose_state)
    outputs_equal_batch(spark, odd, targets, all_messages(spark, odd))
    ranges = targets.current(spark).landed_offsets()
    newest = ranges.batch(spark, ranges.newest_before(spark, 1 << 40))
    assert newest.count() < 50


def test_new_messages_are_read_where_they_arrive(spark, tmp_path):
    # Made-up messages that decoding rejects; the new ones lie in files older than the others.
    parts = {"order_messages": message_frame(spark, ["a", "b"]), "order_messages_next": message_frame(spark, ["x", "c"], first_offset=1)}
    for name, schema in tables.TABLE_SCHEMAS.items():
        parts.get(name, spark.createDataFrame([], schema)).write.parquet(str(tmp_path / f"{name}.parquet"))
    month_ago = time.time() - 30 * 86_400
    for file in Path(tmp_path, "order_messages_next.parquet").iterdir():
        os.utime(file, (month_ago, month_ago))
    targets = streams.run_with_next_messages(spark, str(tmp_path))
    assert sorted((r.offset, r.value) for r in targets.read_quarantine(spark).collect()) == [(0, "a"), (1, "b"), (2, "c")]
    assert not os.path.exists(targets.path("_topic").removeprefix("file:"))  # no second copy of the topic


def test_published_drafts_reach_every_output(spark, sf0001):
    targets = streams.run_drafts_to_outputs(spark, sf0001)
    topic = spark.read.parquet(targets.path("_topic"))
    old = tables.order_messages(spark, sf0001)
    assert topic.count() > old.count() and old.exceptAll(topic.select(*old.columns)).count() == 0
    outputs_equal_batch(spark, sf0001, targets, topic)


def test_offset_ranges_merge(spark):
    rows = [("t", 0, n) for n in (1, 2, 3, 7, 8, 1 << 20, (1 << 20) - 1)] + [("t", 1, 5)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long")
    first = offsets.merged_ranges(offsets.offset_ranges(messages))
    assert sorted(tuple(r)[1:] for r in first.collect()) == [(0, 1, 3), (0, 7, 8), (0, (1 << 20) - 1, 1 << 20), (1, 5, 5)]
    more = spark.createDataFrame([("t", 0, n) for n in (3, 4, 5, 6, 9)], messages.schema)
    assert sorted(r.offset for r in offsets.outside_ranges(more, first).collect()) == [4, 5, 6, 9]
    both = offsets.merged_ranges(first.unionByName(offsets.offset_ranges(more)))
    assert (0, 1, 9) in {tuple(r)[1:] for r in both.collect()}


def test_recovered_orders_count_once(spark, odd):
    targets = streams.run_delivery_stream_job(spark, odd)
    messages = tables.order_messages(spark, odd)
    rejected = decode.reject_bad_orders(messages).filter("reason = 'unknown_field'").select("partition", "offset")
    again = messages.join(rejected, ["partition", "offset"], "left_semi")
    wanted = decode.classify_messages(again, ignore_unknown=True).filter("reason IS NULL").dropDuplicates(["partition", "offset"])
    orders = decode.decoded_messages(messages)
    both = orders.unionByName(wanted.select(*orders.columns)).persist()
    latest = {(r.partition, r.seq) for r in detail.latest_messages(both).collect()}
    for _ in range(2):
        found = streams.recover_orders(spark, targets).collect()
        assert {(r.partition, r.seq) for r in found} == {(r.partition, r.offset) for r in wanted.collect()} != set()
        assert all(r.updates_detail == ((r.partition, r.seq) in latest) for r in found)
        for name, (aggregate, _, _) in jobs.TOTALS.items():
            assert same_rows(targets.read_totals(spark, name).collect(), aggregate(both).collect()) == [], name
        merged = detail.upsert_delivery_records(tables.delivery_records(spark, odd), both)
        assert same_rows(targets.read_detail(spark).collect(), merged.collect()) == []
        left = {(r.partition, r.offset) for r in decode.reject_bad_orders(messages).collect()} - {(r.partition, r.seq) for r in found}
        assert {(r.partition, r.offset) for r in targets.read_quarantine(spark).collect()} == left


def test_only_copied_messages_are_compared(spark):
    # Made-up messages; one has a copy, and so has one without an offset.
    rows = [("t", 0, 1, "a"), ("t", 0, 2, "b"), ("t", 0, 1, "a"), ("t", 1, 1, "c"), ("t", 1, None, "d"), ("t", 1, None, "d")]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    copied = offsets.copied_offsets(messages)
    assert {tuple(r) for r in copied.collect()} == {("t", 0, 1), ("t", 1, None)}
    assert sorted(r.value for r in offsets.distinct_messages(messages, copied).collect()) == ["a", "b", "c", "d"]
