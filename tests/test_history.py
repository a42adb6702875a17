"""Order versions against a plain-Python walk over each order's messages."""

from pyspark.sql import functions as F

from orderflow.operators import decode, detail, history
from orderflow.plans import batch
from orderflow.sources import tables
from tests.compare import same_rows

ADDED = ("version", "valid_from", "valid_to")


def walked(stored, messages):
    """Versions of each order, one message after the other."""
    chains = {r.delivery_id: [(None, tuple(r)[1:])] for r in stored}
    by_id = {}
    for r in messages:
        by_id.setdefault(r.delivery_id, []).append(r)
    for delivery_id, rows in by_id.items():
        one = len({r.partition for r in rows}) == 1
        rows.sort(key=lambda r: r.seq if one else (r.broker_ts, r.partition, r.seq))
        chains.setdefault(delivery_id, []).extend((r.broker_ts, tuple(r.order)) for r in rows)
    for delivery_id, chain in chains.items():
        kept = [v for k, v in enumerate(chain) if k == 0 or v[1] != chain[k - 1][1]]
        for k, (start, values) in enumerate(kept):
            yield (delivery_id, k + 1, start, kept[k + 1][0] if k + 1 < len(kept) else None, *values)


def test_versions_equal_a_walk(spark, odd):
    stored = tables.delivery_records(spark, odd)
    orders = decode.decoded_messages(tables.order_messages(spark, odd))
    # Some orders also reach another partition, with times in another order than offsets.
    moved = orders.filter("seq % 7 = 0").withColumns(
        {"partition": F.lit(9), "food_price": F.col("food_price") + F.col("seq") % 2, "broker_ts": F.expr("broker_ts - INTERVAL 1 DAY")}
    )
    orders = orders.unionByName(moved).persist()
    values = F.struct(*[c for c in detail.detail_rows(orders).columns if c != "delivery_id"])
    fixed = orders.withColumns({c: F.col(c).cast("decimal(17,14)") for c in ("destination_lat", "destination_lon")})
    messages = fixed.select("delivery_id", "partition", "seq", "broker_ts", values.alias("order")).collect()
    found = history.order_history(stored, orders).collect()
    assert same_rows(found, list(walked(stored.collect(), messages))) == []
    assert max(r.version for r in found) > 2


def test_open_versions_are_the_detail_table(spark, odd):
    last = batch.order_history(spark, odd).filter("valid_to IS NULL").drop(*ADDED)
    assert same_rows(last.collect(), batch.upsert_delivery_records(spark, odd).collect()) == []
