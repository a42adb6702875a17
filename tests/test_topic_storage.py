"""Topics stored as folders, appended topics, extreme amounts, strict JSON and
session time zones. All messages are made up."""

import json

import pytest
from pyspark.sql import functions as F

from orderflow.functions.columns import timestamp_text, wire_timestamp
from orderflow.operators import decode, totals
from orderflow.plans import batch, streams
from orderflow.sinks.topic import write_topic
from tests.conftest import message_frame

ORDER = {"deliveryId": "a1", "deliveryDate": "2024-01-01T12:00:00.123456+0900", "foodCategory": "c", "foodPrice": 5000, "deliveryDestination": "Metro North First"}


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The order tables with the topic as a folder of part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("order_messages", "delivery_records", "indexed_documents", "checkpoint_offsets"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("stream, job", [
    (streams.pay_per_destination_stream, batch.pay_per_destination),
    (streams.land_decoded_orders_stream, batch.decode_orders),
    (streams.delivery_information_stream, batch.upsert_delivery_records),
])
def test_streams_read_a_topic_of_part_files(spark, folder, stream, job):
    wanted = job(spark, folder)
    assert stream(spark, folder).select(*wanted.columns).exceptAll(wanted).isEmpty()
    assert stream(spark, folder).count() == wanted.count() > 0


def test_raw_stream_reads_a_topic_of_part_files(spark, folder, sf0001):
    assert streams.order_stream_source(spark, folder).count() == streams.order_stream_source(spark, sf0001).count() > 0


def test_appended_messages_are_all_decoded(spark, tmp_path):
    for batch_number in range(2):
        values = [(f"{batch_number}-{i}", json.dumps({**ORDER, "deliveryId": f"{batch_number}-{i}"})) for i in range(20)]
        write_topic(spark.createDataFrame(values, "key string, value string"), path=f"{tmp_path}/topic")
    assert decode.decode_orders(spark.read.parquet(f"{tmp_path}/topic")).count() == 40


def test_a_huge_price_has_an_exact_total(spark):
    orders = decode.decode_orders(message_frame(spark, [json.dumps({**ORDER, "foodPrice": p}) for p in (1e22, 5)]))
    assert totals.pay_per_destination(orders).first().total_food_price == 10**22 + 5


def test_only_json_objects_are_accepted(spark):
    good = json.dumps(ORDER)
    values = [good, good + " xyz", good + good, f"{good},{good}", good.replace('"', "'"), good.replace("5000", "NaN"), f" {good}\n"]
    kept = decode.decode_orders(message_frame(spark, values)).select("seq").collect()
    assert sorted(r.seq for r in kept) == [0, 6]


def test_local_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 doesn't exist there on this day
        ts = F.lit("2025-03-09 02:30:00.12").cast("timestamp_ntz")
        row = spark.range(1).select(timestamp_text(ts).alias("a"), wire_timestamp(ts).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row == ("2025-03-09 02:30:00.12", "2025-03-09T02:30:00.120000+0900")
