"""Laws of the hub clustering, the change feed and the raw stream source."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderflow.operators import decode
from orderflow.plans import batch, streams
from orderflow.sources import tables
from tests.compare import same_rows
from tests.conftest import message_frame
from tests.test_decode import GOLDEN


def test_hub_clusters_cover_every_located_destination(spark, sf0001):
    hubs = batch.delivery_hub_clusters(spark, sf0001).collect()
    orders = decode.decode_orders(tables.order_messages(spark, sf0001)).filter(
        "not (destination_lat = 36.4 and destination_lon = 127.4) and not (destination_lat = 0 and destination_lon = 0)"
    )
    per_address = {r.delivery_destination: r.n for r in orders.groupBy("delivery_destination").agg(F.count("*").alias("n")).collect()}
    assert {r.delivery_destination: r.orders for r in hubs} == per_address
    assert len({r.hub for r in hubs}) <= 8
    totals = {}
    for r in hubs:
        totals[r.hub] = totals.get(r.hub, 0) + r.orders
    assert all(r.hub_orders == totals[r.hub] for r in hubs)
    # Each destination is nearest to its own hub's centre.
    centres = {r.hub: (r.hub_lat, r.hub_lon) for r in hubs}
    for r in hubs:
        mine = (r.lat - centres[r.hub][0]) ** 2 + (r.lon - centres[r.hub][1]) ** 2
        assert all(mine <= (r.lat - c[0]) ** 2 + (r.lon - c[1]) ** 2 + 1e-9 for c in centres.values())


def test_change_feed_ends_at_the_totals(spark, odd):
    feed = streams.destination_total_updates(spark, odd)
    assert feed.select("batch_id").distinct().count() > 1
    last = Window.partitionBy("delivery_date", "delivery_destination").orderBy(F.col("batch_id").desc())
    final = feed.withColumn("_r", F.row_number().over(last)).filter("_r = 1").drop("_r", "batch_id")
    assert same_rows(final.collect(), batch.pay_per_destination(spark, odd).collect()) == []


def test_raw_stream_holds_each_message_once(spark, odd):
    raw = streams.order_stream_source(spark, odd)
    messages = tables.order_messages(spark, odd)
    expected = messages.dropDuplicates(["topic", "partition", "offset"]).select(*raw.columns)
    assert same_rows(raw.collect(), expected.collect()) == []


def test_change_feed_slices_are_cut_into_files(spark, tmp_path, monkeypatch):
    """No task writes a whole slice of a topic that is read in many parts."""
    folder = str(tmp_path)
    message_frame(spark, GOLDEN * 20).repartition(12).write.parquet(f"{folder}/order_messages.parquet")
    landed, land_topic = [], streams.land_topic

    def noted(messages, topic_dir, slices=None):
        landed.append((messages.rdd.getNumPartitions(), slices))
        land_topic(messages, topic_dir, slices)

    monkeypatch.setattr(streams, "land_topic", noted)
    feed = streams.destination_total_updates(spark, folder, slices=2)
    assert feed.select("batch_id").distinct().count() == 2
    [(parts, files)] = landed
    assert parts > 2 and files >= parts
