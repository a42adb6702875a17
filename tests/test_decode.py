"""Decoding, rejection reasons and the three totals on hand-written messages.

The messages below are made up for these tests. They cover the midnight
boundary in UTC+9, a repeated id arriving later with an earlier order time,
late data, quoted numbers, float charges, epoch milliseconds, missing fields
and extra spaces in the address.
"""

import datetime
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.operators import decode, detail, documents, totals
from tests.conftest import message_frame

GOLDEN = [
    '{"deliveryId":"a1","deliveryDate":"2024-01-01T12:00:00.123456+0900","userId":"u1","foodCategory":"한식","foodPrice":12000,"paymentMethod":"cash","deliveryDistance":1.2,"deliveryDestination":"Metro North First","destinationLat":"37.5","destinationLon":"127.03","deliveryCharge":2600.0}',
    '{"deliveryId":"a2","deliveryDate":"2024-01-01T23:59:59.999999+0900","userId":"u2","foodCategory":"한식","foodPrice":8500,"paymentMethod":"card","deliveryDistance":0.2,"deliveryDestination":"Metro North Second","destinationLat":"37.51","destinationLon":"127.04","deliveryCharge":1100.0}',
    '{"deliveryId":"a3","deliveryDate":"2024-01-01T15:00:00.000000+0000","userId":"u1","foodCategory":"치킨","foodPrice":20000,"paymentMethod":"card","deliveryDistance":3.0,"deliveryDestination":"Metro West First","destinationLat":37.55,"destinationLon":126.91,"deliveryCharge":3000}',
    '{"deliveryId":"a1","deliveryDate":"2024-01-01T11:05:00.120000+0900","userId":"u1","foodCategory":"한식","foodPrice":13000,"paymentMethod":"card","deliveryDistance":1.2,"deliveryDestination":"Metro North First","destinationLat":"37.5","destinationLon":"127.03","deliveryCharge":2700.0}',
    '{"deliveryId":"a4","deliveryDate":"2023-01-02T09:00:00.000000+0900","userId":"u3","foodCategory":"분식","foodPrice":0.1,"paymentMethod":"cash","deliveryDistance":0.5,"deliveryDestination":"  Metro   South First","destinationLat":"37.45","destinationLon":"126.98","deliveryCharge":1500.9}',
    '{"deliveryId":"a5","deliveryDate":1672621200000,"foodCategory":"분식","foodPrice":0.2,"deliveryDestination":"Metro South"}',
]


@pytest.fixture(scope="module")
def golden(spark):
    return decode.decoded_messages(message_frame(spark, GOLDEN))


def test_golden_decodes_every_message(golden):
    rows = {r.seq: r for r in golden.collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    assert rows[0].delivery_date == datetime.datetime(2024, 1, 1, 12, 0, 0, 123000)
    assert rows[1].delivery_date == datetime.datetime(2024, 1, 1, 23, 59, 59, 999000)
    assert rows[2].delivery_date == datetime.datetime(2024, 1, 2, 0, 0, 0)
    assert rows[4].delivery_charge == 1500
    assert rows[5].delivery_date == datetime.datetime(2023, 1, 2, 10, 0, 0)
    assert rows[5].user_id is None and rows[5].delivery_charge == 0 and rows[5].destination_lat == 0.0


def test_golden_totals(golden):
    dest = {(r.delivery_date.isoformat(), r.delivery_destination): (r.total_food_price, r.total_delivery_charge)
            for r in totals.pay_per_destination(golden).collect()}
    assert dest == {
        ("2023-01-02", "Metro South"): (Decimal("0.3"), Decimal("1500")),
        ("2024-01-01", "Metro North"): (Decimal("33500"), Decimal("6400")),
        ("2024-01-02", "Metro West"): (Decimal("20000"), Decimal("3000")),
    }
    day = {(r.month, r.day): r.total_delivery_charge for r in totals.charge_per_day(golden).collect()}
    assert day == {(1, "monday"): Decimal("7900"), (1, "tuesday"): Decimal("3000")}
    cat = {(r.delivery_date.isoformat(), r.food_category): r.total_food_price
           for r in totals.pay_per_category(golden).collect()}
    assert cat == {
        ("2023-01-02", "분식"): Decimal("0.3"),
        ("2024-01-01", "한식"): Decimal("33500"),
        ("2024-01-02", "치킨"): Decimal("20000"),
    }


@pytest.mark.parametrize("block", [1, 2, 65536])
def test_golden_running_totals(golden, block):
    rows = totals.running_totals_category(golden, block_offsets=block).orderBy("seq").collect()
    assert [r.running_food_price for r in rows] == [
        Decimal(x) for x in ["12000", "20500", "20000", "33500", "0.1", "0.3"]
    ]


def test_golden_detail_and_index(spark, golden):
    stored = spark.createDataFrame([], "doc_id string")
    latest = {r.delivery_id: r for r in detail.latest_messages(golden).collect()}
    assert len(latest) == 5 and latest["a1"].food_price == 13000.0 and latest["a1"].seq == 3
    docs = {r.doc_id: r.doc for r in documents.index_new_documents(golden, stored).collect()}
    assert len(docs) == 5
    assert json.loads(docs["a1"]) == {
        "deliveryId": "a1", "deliveryDate": "2024-01-01 12:00:00.123", "userId": "u1", "foodCategory": "한식",
        "foodPrice": 12000.0, "paymentMethod": "cash", "deliveryDistance": 1.2,
        "deliveryDestination": "Metro North First", "deliveryCharge": 2600,
        "location": {"lat": 37.5, "lon": 127.03},
    }
    assert list(json.loads(docs["a5"])) == documents.DOCUMENT_FIELDS
    assert json.loads(docs["a5"])["deliveryDate"] == "2023-01-02 10:00:00.0"
    assert json.loads(docs["a5"])["userId"] is None


# Deliberately corrupted messages, made up for this test: one change to the first
# golden message per case, with the reason it must get.
REJECTS = [
    ("{bad", "malformed"),
    ("[1]", "malformed"),
    (None, "malformed"),
    (GOLDEN[0][:-1] + ',"tip":100}', "unknown_field"),
    (GOLDEN[0].replace('"foodPrice":12000', '"foodPrice":"abc"'), "bad_number"),
    (GOLDEN[0].replace('"foodPrice":12000', '"foodPrice":"NaN"'), "bad_number"),
    (GOLDEN[0].replace('"foodPrice":12000', '"foodPrice":"1,200"'), "bad_number"),
    (GOLDEN[0].replace('"deliveryCharge":2600.0', '"deliveryCharge":3e10'), "bad_number"),
    (GOLDEN[0].replace('"deliveryDate":"2024-01-01T12:00:00.123456+0900",', ''), "bad_timestamp"),
    (GOLDEN[0].replace('2024-01-01T12:00:00.123456+0900', 'soon'), "bad_timestamp"),
    (GOLDEN[0].replace('2024-01-01T12:00:00.123456+0900', '2025-13-45T99:00:00+0900'), "bad_timestamp"),
    (GOLDEN[0].replace('"deliveryDestination":"Metro North First",', ''), "bad_address"),
    (GOLDEN[0].replace('Metro North First', 'Metro'), "bad_address"),
    (GOLDEN[0].replace('"deliveryId":"a1",', ''), "missing_key"),
    (GOLDEN[0].replace('"foodCategory":"한식",', ''), "missing_key"),
    (GOLDEN[0].replace('"foodCategory":"한식"', '"foodCategory":"' + "x" * 101 + '"'), "out_of_range"),
    (GOLDEN[0].replace('"destinationLon":"127.03"', '"destinationLon":1000'), "out_of_range"),
]


def test_each_reject_gets_its_reason(spark):
    values = [v for v, _ in REJECTS]
    got = {r.offset: r.reason for r in decode.reject_bad_orders(message_frame(spark, values)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REJECTS)}
    assert decode.decode_orders(message_frame(spark, values)).count() == 0


def test_strict_fails_on_a_bad_message_and_passes_clean_input(spark):
    with pytest.raises(Exception, match="bad order message"):
        decode.decode_orders_strict(message_frame(spark, GOLDEN + ["{bad"])).count()
    assert decode.decode_orders(message_frame(spark, GOLDEN), on_error="fail").count() == 6


def test_copies_count_once(spark):
    frame = message_frame(spark, GOLDEN)
    doubled = frame.unionByName(frame)
    assert decode.decode_orders(doubled).count() == 6
    assert totals.pay_per_destination(decode.decode_orders(doubled)).agg(F.sum("total_food_price")).first()[0] == Decimal(
        "53500.3"
    )


def test_order_time_follows_the_given_zone(spark):
    # Made-up message: noon in UTC+9 is 03:00 UTC and 04:00 in UTC+1.
    rows = decode.decode_orders(message_frame(spark, GOLDEN[:1]), offset_minutes=60).collect()
    assert rows[0].delivery_date == datetime.datetime(2024, 1, 1, 4, 0, 0, 123000)


def test_an_id_across_partitions_follows_broker_time(spark, tmp_path):
    # Made-up topic: order "x" sits in two partitions; the message with the lower
    # offset reached the broker later, so it is the latest one.
    from orderflow.schema import MESSAGE_SCHEMA
    from tests.compare import same_rows

    first = GOLDEN[0].replace('"a1"', '"x"')
    later = GOLDEN[3].replace('"a1"', '"x"')
    t0 = datetime.datetime(2024, 1, 2, 0, 0, 0)
    rows = [
        ("x", first, "food-orders", 0, 50, t0),
        ("x", later, "food-orders", 1, 7, t0 + datetime.timedelta(minutes=5)),
        ("y", GOLDEN[1], "food-orders", 1, 8, t0 + datetime.timedelta(minutes=6)),
    ]
    topic = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    decoded = decode.decoded_messages(topic)
    latest = {r.delivery_id: (r.partition, r.seq) for r in detail.latest_messages(decoded).collect()}
    earliest = {r.delivery_id: (r.partition, r.seq) for r in detail.earliest_messages(decoded).collect()}
    assert latest["x"] == (1, 7) and earliest["x"] == (0, 50)
    report = detail.duplicate_delivery_report(decoded).collect()
    assert [(r.first_partition, r.first_seq, r.last_seq, r.changed) for r in report] == [(0, 50, 7, True)]

    folder = str(tmp_path)
    topic.write.parquet(f"{folder}/order_messages.parquet")
    got = detail.duplicate_delivery_report(decoded).collect()
    assert same_rows(got, duck_topic(folder).sql(detail.DUPLICATE_DELIVERY_REPORT_SQL).fetchall()) == []


def duck_topic(folder):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_messages AS SELECT * FROM read_parquet('{folder}/order_messages.parquet/*.parquet')")
    return con


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"userId": {"a": 1}}, "malformed"),
        ({"deliveryDestination": ["Metro North"]}, "malformed"),
        ({"userId": '{"a":1}'}, None),
        ({"deliveryDestination": "[new] North First"}, None),
        ({"userId": 12.50}, None),
        ({"foodCategory": True}, None),
        ({"deliveryDestination": False}, "bad_address"),
        ({"foodPrice": {"userId": 1}}, "bad_number"),
        ({"deliveryCharge": [1]}, "bad_number"),
        ({"deliveryDistance": True}, "bad_number"),
        ({"deliveryDate": {}}, "bad_timestamp"),
        ({"deliveryDate": True}, "bad_timestamp"),
        ({"deliveryDate": 253402300799000999}, "bad_timestamp"),
        ({"deliveryDate": 1672621200000000}, None),
    ],
)
def test_json_types_of_fields(spark, change, reason):
    message = json.dumps({**json.loads(GOLDEN[0]), **change}, ensure_ascii=False)
    row = decode.classify_messages(message_frame(spark, [message])).select("reason").first()
    assert row.reason == reason


def test_text_around_a_message(spark):
    tails = ["] xyz", "} xyz", "]", ', {"a":1}', "]] [", " \n"]
    rows = decode.classify_messages(message_frame(spark, [GOLDEN[0] + tail for tail in tails])).collect()
    assert [r.reason for r in sorted(rows, key=lambda r: r.offset)] == ["malformed"] * 5 + [None]


def test_repeated_fields_take_their_last_value(spark):
    message = GOLDEN[0].replace('"userId":"u1"', '"userId":"u1","foodPrice":"x","userId":"u2"')
    row = decode.classify_messages(message_frame(spark, [message])).first()
    assert (row.reason, row.user_id, row.food_price) == (None, "u2", 12000.0)


def test_totals_that_do_not_fit_are_null(spark):
    prices = {"한식": ["6e31", "6e31"], "치킨": ["1e33", "5"], "분식": ["6e31", "5"]}
    texts = [GOLDEN[0].replace("한식", food).replace("12000", price) for food, held in prices.items() for price in held]
    found = totals.pay_per_category(decode.decoded_messages(message_frame(spark, texts))).collect()
    assert {r.food_category: r.total_food_price for r in found} == {"한식": None, "치킨": None, "분식": Decimal("60000000000000000000000000000005")}


def test_decoding_compiles_to_short_methods(spark, tmp_path, capsys):
    """The JVM doesn't optimise methods of 8,000 bytes or more."""
    message_frame(spark, GOLDEN).write.parquet(str(tmp_path / "topic"))
    decode.classify_messages(spark.read.parquet(str(tmp_path / "topic"))).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_order_times_at_the_edges(spark):
    times = {
        "2024-01-01T00:00:60.000+0900": datetime.datetime(2024, 1, 1, 0, 1),
        "2024-01-01T00:00:60.5+0900": None,
        "2024-02-30T00:00:00+0900": None,
        "2024-01-01T24:00:00+0900": None,
        "2024-01-01 23:59:59.9Z": datetime.datetime(2024, 1, 2, 8, 59, 59, 900000),
        "0001-01-02T00:00:00+09:00": datetime.datetime(1, 1, 2),
        "9999-12-31T23:59:59.999999+09": datetime.datetime(9999, 12, 31, 23, 59, 59, 999000),
    }
    values = [json.dumps(json.loads(GOLDEN[0]) | {"deliveryDate": t}) for t in times]
    rows = decode.classify_messages(message_frame(spark, values)).orderBy("offset").collect()
    assert [r.delivery_date for r in rows] == list(times.values())


def test_candidates_hold_one_payload_where_both_choices_agree(spark, golden):
    rows = detail.message_candidates(golden).collect()
    assert rows and all(r.by_offset.payload is not None and r.by_time.payload is None for r in rows)
    assert detail.latest_messages(golden).filter("food_price is null").count() == 0
