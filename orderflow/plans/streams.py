"""Streaming runs of the order job over a folder of order tables.

Each function starts the job's streaming queries on the ``order_messages`` table
of the folder, read as a stream from its earliest message, runs them until they
have caught up (``availableNow``), and returns the resulting table. Outputs and
checkpoints live in a fresh folder under the session's ``spark.checkpoint.dir``,
so a run never reuses another run's state.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import detail, enrich, totals
from orderflow.plans.batch import mark_processed
from orderflow.session import new_run_folder
from orderflow.sinks.jdbc import JdbcDatabase
from orderflow.sinks.tables import BatchTable
from orderflow.sinks.topic import write_topic
from orderflow.sources import tables
from orderflow.streaming import chosen, jobs
from orderflow.streaming.chosen import ChosenTotals

CATCH_UP = {"availableNow": True}


def _setup(spark: SparkSession, folder: str, name: str, with_state: bool = True) -> jobs.OrderTargets:
    targets = jobs.OrderTargets(new_run_folder(spark, name))
    jobs.create_tables(
        spark,
        targets,
        tables.delivery_records(spark, folder) if with_state else None,
        tables.indexed_documents(spark, folder) if with_state else None,
    )
    return targets


def _topic(spark: SparkSession, folder: str, with_next: bool = False) -> DataFrame:
    """The folder's order_messages table as a stream of raw messages; ``with_next`` once
    order_messages_next has arrived too. Files of any age are read, whichever is older."""
    names = "{order_messages,order_messages_next}" if with_next else "order_messages"
    return jobs.order_stream_source(spark, folder, file_glob=f"{names}.parquet", options={"maxFileAge": "36500d"})


def order_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic as streamed from the earliest offset: one row per distinct
    message, nothing decoded or dropped."""
    run = new_run_folder(spark, "order_stream_source")
    stream = _topic(spark, folder).dropDuplicates(["topic", "partition", "offset"])
    out = os.path.join(run, "messages")
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(run, "_checkpoint"))
        .trigger(**CATCH_UP)
        .start()
    )
    jobs.run_until_caught_up([q])
    return spark.read.schema(tables.TABLE_SCHEMAS["order_messages"]).parquet(out).select(
        "topic", "partition", "offset", "key", "value", "broker_ts"
    )


def _run(spark: SparkSession, folder: str, name: str, outputs: tuple[str, ...], **kwargs) -> jobs.OrderTargets:
    targets = _setup(spark, folder, name)
    jobs.run_until_caught_up(jobs.start_order_job(spark, _topic(spark, folder), targets, CATCH_UP, outputs, **kwargs))
    return targets


def land_decoded_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the topic once into the landing table (and rejected messages into
    the quarantine); returns the landed orders."""
    return _run(spark, folder, "land_decoded_orders", ("quarantine",)).read_landing(spark)


def delivery_information_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the topic into the detail table; returns the final table."""
    targets = _run(spark, folder, "delivery_information", ("quarantine", "records"), records={"index": False})
    return targets.read_detail(spark)


def delivery_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streams create-only documents into the index; returns the final index."""
    targets = _run(spark, folder, "delivery_index", ("quarantine", "records"), records={"detail_table": False})
    return targets.read_index(spark)


def _totals_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _run(spark, folder, name, ("quarantine", name)).read_totals(spark, name)


def pay_per_destination_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the date and district totals current; returns the final table."""
    return _totals_stream(spark, folder, "pay_per_destination")


def charge_per_day_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the month and weekday totals current; returns the final table."""
    return _totals_stream(spark, folder, "charge_per_day")


def pay_per_category_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the date and category totals current; returns the final table."""
    return _totals_stream(spark, folder, "pay_per_category")


def delivery_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job; returns the final detail table."""
    return run_delivery_stream_job(spark, folder).read_detail(spark)


def run_delivery_stream_job(spark: SparkSession, folder: str) -> jobs.OrderTargets:
    """Runs the whole job until caught up; returns where its outputs are."""
    return _run(spark, folder, "delivery_stream_job", jobs.ALL_OUTPUTS)


def run_database_outputs(spark: SparkSession, folder: str, db: JdbcDatabase) -> jobs.OrderTargets:
    """Runs the whole job with the detail and total tables also kept in ``db``."""
    jobs.create_jdbc_tables(db, tables.delivery_records(spark, folder))
    return _run(spark, folder, "database_outputs", jobs.ALL_OUTPUTS, jdbc=db)


def database_outputs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the job with an embedded in-memory database as target; returns the detail
    table as read back from there. Only a local session's own process sees that database:
    on a cluster, call :func:`run_database_outputs` with yours."""
    db = JdbcDatabase(spark, f"jdbc:derby:memory:orders_{uuid.uuid4().hex[:12]};create=true")
    run_database_outputs(spark, folder, db)
    return jobs.jdbc_tables(db)["delivery_information"].read()


def land_topic(messages: DataFrame, topic_dir: str, slices: int | None = None) -> None:
    """Appends messages to a folder that a file stream reads as the topic, in as
    many files as they are read in, or cut into ``slices`` files by offset range."""
    out = messages.repartitionByRange(slices, "partition", "offset") if slices else messages
    out.write.mode("append").parquet(topic_dir)


def run_resumed_stream_job(spark: SparkSession, folder: str) -> jobs.OrderTargets:
    """Runs the job up to the stored offsets, stops, lands the rest of the topic
    and resumes from the same checkpoints."""
    targets = _setup(spark, folder, "delivery_stream_resume")
    topic_dir = targets.path("_topic")
    messages = mark_processed(tables.order_messages(spark, folder), tables.checkpoint_offsets(spark, folder))

    land_topic(messages.filter(F.col("processed")).drop("processed"), topic_dir)
    source = jobs.order_stream_source(spark, topic_dir)
    jobs.run_until_caught_up(jobs.start_order_job(spark, source, targets, CATCH_UP))

    land_topic(messages.filter(~F.col("processed")).drop("processed"), topic_dir)
    source = jobs.order_stream_source(spark, topic_dir)
    jobs.run_until_caught_up(jobs.start_order_job(spark, source, targets, CATCH_UP))
    return targets


def delivery_stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop at the stored offsets, resume from the checkpoint; returns the final
    pay_per_destination table."""
    return run_resumed_stream_job(spark, folder).read_totals(spark, "pay_per_destination")


def destination_total_updates(spark: SparkSession, folder: str, slices: int = 4) -> DataFrame:
    """The change feed of pay_per_destination: the absolute totals emitted for
    each changed key in each micro-batch, with the micro-batch number.

    The topic is landed by offset range and read in ``slices`` micro-batches, so the feed
    shows how totals grow as the stream advances. A slice has as many files as its share of
    the parts that the topic is read in, so no task writes more than about one such part.
    """
    targets = _setup(spark, folder, "destination_total_updates", with_state=False)
    topic_dir = targets.path("_topic")
    messages = tables.order_messages(spark, folder)
    files = -(-messages.rdd.getNumPartitions() // slices)
    land_topic(messages, topic_dir, slices * files)
    feed = BatchTable(targets.path("pay_per_destination_updates"), jobs.DESTINATION_TOTALS_SCHEMA)
    source = jobs.order_stream_source(spark, topic_dir, max_files_per_trigger=files)
    orders = jobs.valid_rows(jobs.classified_rows(source, dedupe_copies=True))
    changed = totals.pay_per_destination(orders)

    def write(batch: DataFrame, batch_id: int) -> None:
        feed.write_batch(batch, batch_id)

    q = (
        changed.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", targets.checkpoint("updates"))
        .trigger(**CATCH_UP)
        .start()
    )
    jobs.run_until_caught_up([q])
    return feed.batches(spark).select("batch_id", *jobs.DESTINATION_TOTALS_SCHEMA.fieldNames())


def backfill_all_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds every output from the whole topic in one batch; returns the
    rebuilt detail table."""
    targets = jobs.OrderTargets(new_run_folder(spark, "backfill"))
    return backfill(
        spark,
        tables.order_messages(spark, folder),
        tables.delivery_records(spark, folder),
        tables.indexed_documents(spark, folder),
        targets,
    )


def backfill(
    spark: SparkSession,
    messages: DataFrame,
    stored_records: DataFrame,
    stored_index: DataFrame,
    targets: jobs.OrderTargets,
) -> DataFrame:
    """Rebuilds all outputs of ``targets`` from the topic, replacing what their readers
    see (see :func:`orderflow.streaming.jobs.rebuild`); returns the detail table."""
    jobs.rebuild(spark, messages, targets, stored_records, stored_index)
    return targets.read_detail(spark)


def _continued(spark: SparkSession, source: DataFrame, targets: jobs.OrderTargets) -> None:
    """Runs the job on the topic from where it stopped."""
    jobs.run_until_caught_up(jobs.start_order_job(spark, source, targets, CATCH_UP))


def run_with_next_messages(spark: SparkSession, folder: str, lose_state: bool = False) -> jobs.OrderTargets:
    """Runs the job, stops it, and goes on when order_messages_next has reached the
    topic. With ``lose_state`` all outputs are rebuilt in between, and the job starts
    without its earlier checkpoints."""
    targets = _setup(spark, folder, "next_messages")
    _continued(spark, _topic(spark, folder), targets)
    if lose_state:
        stored_tables = tables.delivery_records(spark, folder), tables.indexed_documents(spark, folder)
        backfill(spark, tables.order_messages(spark, folder), *stored_tables, targets)
    _continued(spark, _topic(spark, folder, with_next=True), targets)
    return targets


def quarantine_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table after a restart with newly arrived messages: every message
    that decoding rejects, once, with the reason."""
    return run_with_next_messages(spark, folder).read_quarantine(spark)


def recover_lost_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds all outputs after the job's checkpoints are lost, and streams on; returns
    the final pay_per_destination table."""
    return run_with_next_messages(spark, folder, lose_state=True).read_totals(spark, "pay_per_destination")


def run_drafts_to_outputs(spark: SparkSession, folder: str) -> jobs.OrderTargets:
    """Publishes the order drafts behind the messages of the topic and lets the job, which
    had stopped there, process them."""
    targets = _setup(spark, folder, "drafts_to_outputs")
    topic_dir = targets.path("_topic")
    land_topic(tables.order_messages(spark, folder), topic_dir)
    _continued(spark, jobs.order_stream_source(spark, topic_dir), targets)
    drafts = enrich.order_producer_messages(tables.order_drafts(spark, folder), tables.gazetteer(spark, folder))
    write_topic(drafts, path=topic_dir)
    _continued(spark, jobs.order_stream_source(spark, topic_dir), targets)
    return targets


def drafts_to_outputs_job(spark: SparkSession, folder: str) -> DataFrame:
    """From order drafts to current outputs; returns the final pay_per_destination table."""
    return run_drafts_to_outputs(spark, folder).read_totals(spark, "pay_per_destination")


def recover_orders(spark: SparkSession, targets: jobs.OrderTargets) -> DataFrame:
    """Recovers orders that were rejected for an unknown field and brings every output up
    to date; returns the recovered messages, and for each whether it now decides its
    order's detail row."""
    recovered = jobs.recover_unknown_fields(spark, targets)
    jobs.run_until_caught_up(jobs.start_output_queries(spark, targets.current(spark), CATCH_UP))
    landed = jobs.valid_rows(targets.current(spark).landing().batches(spark))
    rivals = landed.join(recovered.select("delivery_id").distinct(), "delivery_id", "left_semi")
    latest = detail.latest_messages(rivals).select("delivery_id", "partition", "seq", F.lit(True).alias("latest"))
    rows = recovered.join(latest, ["delivery_id", "partition", "seq"], "left")
    columns = ["delivery_id", "delivery_date", "food_category", "food_price", "delivery_destination", "delivery_charge"]
    return rows.select("partition", "seq", *columns, F.coalesce("latest", F.lit(False)).alias("updates_detail"))


def recover_unknown_field_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the job and then recovers the orders whose only fault is an unknown field."""
    return recover_orders(spark, run_delivery_stream_job(spark, folder))


def _chosen_totals(spark: SparkSession, folder: str, name: str, table: Callable[[str], ChosenTotals], before: DataFrame) -> DataFrame:
    """Lands the topic and keeps totals over one message per order, from the content
    ``before`` the first message on."""
    targets = _run(spark, folder, name, ("quarantine",))
    totals_of, orders = table(targets.path(name)), spark.createDataFrame([], jobs.LANDED_SCHEMA)
    totals_of.create(orders, before)
    write = lambda batch, batch_id: totals_of.write(batch, batch_id, before)
    jobs.run_until_caught_up([jobs.start_on_orders(spark, targets, name, write, CATCH_UP)])
    return totals_of.read(orders, before)


def order_map_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps orders and amounts per day and map cell current, over the documents that the
    search index holds."""
    before = chosen.document_orders(tables.indexed_documents(spark, folder))
    return _chosen_totals(spark, folder, "order_map", chosen.order_map, before)


def net_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps revenue per date, district and category current; each order counts once, with
    its latest values."""
    return _chosen_totals(spark, folder, "net_revenue", chosen.net_revenue, tables.delivery_records(spark, folder))
