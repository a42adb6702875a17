"""Totals over one message per order against the finished tables they describe, for
several cuts of the topic."""

import collections
import math
from decimal import ROUND_FLOOR, Decimal

import pytest

from orderflow.operators import decode, documents
from orderflow.plans import batch, streams
from orderflow.session import new_run_folder
from orderflow.sources import tables
from orderflow.streaming import chosen
from tests.compare import same_rows

CENT, MICRO = Decimal("0.01"), Decimal("0.000001")


def summed(rows):
    """Count, price and charge per key of (key, price, charge) rows."""
    totals = collections.defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for key, price, charge in rows:
        total = totals[key]
        total[0] += 1
        total[1] += Decimal(repr(price)).quantize(MICRO) if price is not None and math.isfinite(price) else 0
        total[2] += charge or 0
    return [(*key, *total) for key, total in totals.items()]


@pytest.fixture(scope="module")
def map_cells(spark, odd):
    orders = decode.decoded_messages(tables.order_messages(spark, odd))
    index = chosen.document_orders(documents.final_index(orders, tables.indexed_documents(spark, odd))).collect()
    cell = lambda x: Decimal(repr(x)).quantize(CENT, ROUND_FLOOR)
    return summed(
        ((r.delivery_date.date(), cell(r.destination_lat), cell(r.destination_lon)), r.food_price, r.delivery_charge)
        for r in index if None not in (r.delivery_date, r.destination_lat, r.destination_lon)
    )


@pytest.fixture(scope="module")
def revenue(spark, odd):
    def place(address):
        tokens = [t for t in (address or "").split(" ") if t]
        return " ".join(tokens[:2]) if len(tokens) > 1 else None

    rows = batch.upsert_delivery_records(spark, odd).collect()
    day = lambda r: r.delivery_date and r.delivery_date.date()
    return summed(((day(r), place(r.delivery_destination), r.food_category), r.food_price, r.delivery_charge) for r in rows)


def test_streams_equal_the_finished_tables(spark, odd, map_cells, revenue):
    assert same_rows(streams.order_map_stream(spark, odd).collect(), map_cells) == []
    assert same_rows(streams.net_revenue_stream(spark, odd).collect(), revenue) == []


@pytest.mark.parametrize("name", ["order_map", "net_revenue"])
def test_any_cut_and_replays_give_the_same(spark, odd, map_cells, revenue, name):
    orders = decode.decoded_messages(tables.order_messages(spark, odd)).persist()
    before = chosen.document_orders(tables.indexed_documents(spark, odd)) if name == "order_map" else tables.delivery_records(spark, odd)
    table = getattr(chosen, name)(f"{new_run_folder(spark, name)}/t")
    table.create(orders, before)
    parts = [orders.filter(f"pmod(hash(seq), 3) = {k}") for k in (2, 0, 1)]
    for number, part in [(0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2])]:
        table.write(part, number, before)
    assert same_rows(table.read(orders, before).collect(), map_cells if name == "order_map" else revenue) == []
