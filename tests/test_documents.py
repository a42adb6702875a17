"""Search-document queries against a plain-Python computation over the decoded
rows (decoding itself is checked against reference SQL elsewhere)."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderflow.operators import decode
from orderflow.plans import batch
from orderflow.sources import tables


def _text_time(ts) -> str:
    ms = f"{ts.microsecond // 1000:03d}".rstrip("0") or "0"
    return ts.strftime("%Y-%m-%d %H:%M:%S") + "." + ms


def _doc(r) -> dict:
    return {
        "deliveryId": r.delivery_id,
        "deliveryDate": _text_time(r.delivery_date),
        "userId": r.user_id,
        "foodCategory": r.food_category,
        "foodPrice": r.food_price,
        "paymentMethod": r.payment_method,
        "deliveryDistance": r.delivery_distance,
        "deliveryDestination": r.delivery_destination,
        "deliveryCharge": r.delivery_charge,
        "location": {"lat": r.destination_lat, "lon": r.destination_lon},
    }


def _order_key(r, spans, earliest):
    if spans:
        key = (r.broker_ts, r.partition, r.seq)
    else:
        key = (r.seq,)
    return key


def _pick(rows, earliest):
    spans = len({r.partition for r in rows}) > 1
    chooser = min if earliest else max
    return chooser(rows, key=lambda r: _order_key(r, spans, earliest))


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = decode.decoded_messages(tables.order_messages(spark, folder)).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.delivery_id, []).append(r)
    stored = {r.doc_id: r.doc for r in tables.indexed_documents(spark, folder).collect()}
    return folder, by_id, stored


def test_index_new_documents(spark, case):
    folder, by_id, stored = case
    expected = {i: _doc(_pick(rs, True)) for i, rs in by_id.items() if i not in stored}
    got = {r.doc_id: json.loads(r.doc) for r in batch.index_new_documents(spark, folder).collect()}
    assert got == expected
    assert all(list(d) == list(_doc(_pick(by_id[i], True))) for i, d in got.items())


def test_index_create_conflicts(spark, case):
    folder, by_id, stored = case
    expected = {}
    for i, doc in stored.items():
        if i in by_id:
            mine = _doc(_pick(by_id[i], True))
            theirs = json.loads(doc)
            expected[i] = (len(by_id[i]), theirs == mine and list(theirs) == list(mine))
    got = {r.doc_id: (r.messages, r.same_as_stored) for r in batch.index_create_conflicts(spark, folder).collect()}
    assert got == expected


def _coordinate(x) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("1e-14"), rounding=ROUND_HALF_UP)


def test_index_detail_divergence(spark, case):
    folder, by_id, stored = case
    index = {i: json.loads(d) for i, d in stored.items()}
    for i, rs in by_id.items():
        index.setdefault(i, _doc(_pick(rs, True)))
    detail = {r.delivery_id: r for r in batch.upsert_delivery_records(spark, folder).collect()}
    expected = {}
    for i, d in index.items():
        if i not in detail:
            continue
        r = detail[i]
        date = r.delivery_date.replace(microsecond=r.delivery_date.microsecond // 1000 * 1000) if r.delivery_date else None
        loc = d.get("location") or {}
        pairs = [
            (d.get("deliveryDate"), _text_time(date) if date else None),
            (d.get("userId"), r.user_id),
            (d.get("foodCategory"), r.food_category),
            (d.get("foodPrice"), r.food_price),
            (d.get("paymentMethod"), r.payment_method),
            (d.get("deliveryDistance"), r.delivery_distance),
            (d.get("deliveryDestination"), r.delivery_destination),
            (d.get("deliveryCharge"), r.delivery_charge),
            (None if loc.get("lat") is None else _coordinate(loc["lat"]), r.destination_lat),
            (None if loc.get("lon") is None else _coordinate(loc["lon"]), r.destination_lon),
        ]
        differing = sum(1 for a, b in pairs if a != b)
        if differing:
            expected[i] = (differing, d.get("foodPrice"), r.food_price)
    got = {
        r.delivery_id: (r.differing_fields, r.index_food_price, r.detail_food_price)
        for r in batch.index_detail_divergence(spark, folder).collect()
    }
    assert got == expected


def test_search_documents_cover_every_order(spark, case):
    folder, by_id, _ = case
    got = {(r.partition, r.seq): json.loads(r.doc) for r in batch.search_documents(spark, folder).collect()}
    expected = {(r.partition, r.seq): _doc(r) for rs in by_id.values() for r in rs}
    assert got == expected
