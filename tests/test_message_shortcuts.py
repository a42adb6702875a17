"""Usual messages and orders take shorter ways through decoding and the candidates; the
results must equal those of the long ways."""

import json

from orderflow.operators import decode, detail
from orderflow.streaming import jobs
from tests.conftest import message_frame

# A made-up order.
ORDER = {
    "deliveryId": "a", "deliveryDate": "2025-03-04T12:00:00.000000+0900", "userId": "u", "foodCategory": "soup",
    "foodPrice": 9000, "paymentMethod": "card", "deliveryDistance": 1.5, "deliveryDestination": "Hill Town 5",
    "destinationLat": "36.5", "destinationLon": "127.5", "deliveryCharge": 2000.0,
}


def test_field_order_does_not_matter(spark):
    usual, turned = json.dumps(ORDER), json.dumps(dict(reversed(ORDER.items())))
    twice = usual[:-1] + ', "userId": "v"}'
    unknown = usual[:-1] + ', "tip": 1}'
    rows = decode.classify_messages(message_frame(spark, [usual, turned, twice, unknown])).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None, None, None, "unknown_field"]
    assert [r.user_id for r in rows[:3]] == ["u", "u", "v"]
    assert all(rows[0][c] == rows[1][c] for c in detail.PAYLOAD_COLUMNS)


def test_single_messages_are_their_own_candidates(spark):
    ids = ["a", "b", "a", "c", "c", "c", "d"]
    orders = decode.decoded_messages(message_frame(spark, [json.dumps({**ORDER, "deliveryId": i, "foodPrice": n}) for n, i in enumerate(ids)]))
    counted = detail.counted_messages(orders)
    for latest in (True, False):
        short, long = detail.counted_candidates(counted, latest), detail.message_candidates(orders, latest)
        found, wanted = [{r.delivery_id: r for r in rows.collect()} for rows in (short, long)]
        assert found == wanted and len(found) == short.count() == 4


def test_job_leaves_no_method_too_long_to_compile(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    try:
        spark.conf.unset(name)
        jobs.start_output_queries(spark, jobs.OrderTargets("unused"), {"availableNow": True}, outputs=())
        assert int(spark.conf.get(name)) <= 8000
        spark.conf.set(name, "9000")
        jobs.start_output_queries(spark, jobs.OrderTargets("unused"), {"availableNow": True}, outputs=())
        assert spark.conf.get(name) == "9000"
    finally:
        spark.conf.set(name, before)
