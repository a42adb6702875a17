"""Batch jobs over a folder of order tables.

Each function takes a session and the folder that holds the tables, reads what it
needs, and returns the job's result as a DataFrame; nothing is collected. Jobs that
keep a table write it to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import row_amount
from orderflow.operators import (
    approx,
    decode,
    demand,
    detail,
    documents,
    enrich,
    fees,
    history,
    hubs,
    reports,
    suggest,
    totals,
)
from orderflow.schema import MESSAGE_SCHEMA
from orderflow.session import new_run_folder, stored
from orderflow.sinks.topic import write_topic
from orderflow.sources import tables
from orderflow.streaming import jobs


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid messages of the topic, decoded, with topic and broker_ts."""
    return decode.decoded_messages(tables.order_messages(spark, folder))


def decoded_once(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The decoded topic (only ``columns``, when given) written once, for jobs that
    read it in more than one branch: decoding the JSON twice costs more than
    writing and reading the narrow typed rows, and the written table also cuts the
    lineage, so a lost executor does not send the job back to the raw topic."""
    rows = decode.decoded_messages(tables.order_messages(spark, folder))
    return stored(rows.select(*columns) if columns else rows, "decoded_orders")


def decoded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded topic with the order columns only (no topic or broker time)."""
    return decode.decode_orders(tables.order_messages(spark, folder))


def decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders, one per distinct valid message. Rejected messages go to a
    quarantine table, from the same decode."""
    targets = jobs.OrderTargets(new_run_folder(spark, "decode_orders"))
    classified = stored(jobs.classified_rows(tables.order_messages(spark, folder), True), "classified_messages")
    targets.quarantine().write_batch(jobs.rejected_rows(classified), 0)
    return jobs.valid_rows(classified).select(*decode.DECODED_COLUMNS)


def reject_bad_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages as stored, each with the first reason that applies."""
    return decode.reject_bad_orders(tables.order_messages(spark, folder))


def decode_orders_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders, or a failed job if the topic holds any bad message."""
    return decode.decode_orders_strict(tables.order_messages(spark, folder))


def decode_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic partition and reason, with their offset range."""
    return decode.decode_error_summary(tables.order_messages(spark, folder))


def destination_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each order as local date, district and decimal price and charge."""
    rows = totals.destination_rows(decoded_orders(spark, folder))
    return rows.withColumns({"food_price": row_amount("food_price"), "delivery_charge": row_amount("delivery_charge")})


def weekday_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each order as month, weekday name and decimal charge."""
    rows = totals.weekday_rows(decoded_orders(spark, folder))
    return rows.withColumns({"delivery_charge": row_amount("delivery_charge")})


def category_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each order as local date, food category and decimal price."""
    rows = totals.category_rows(decoded_orders(spark, folder))
    return rows.withColumns({"food_price": row_amount("food_price")})


def pay_per_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price and charge totals per local date and district."""
    return totals.pay_per_destination(decoded_orders(spark, folder))


def charge_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact charge total per month and weekday, pooled across years."""
    return totals.charge_per_day(decoded_orders(spark, folder))


def pay_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price total per local date and food category."""
    return totals.pay_per_category(decoded_orders(spark, folder))


def running_totals_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the running price and charge totals of its date and district."""
    columns = ["partition", "seq", "delivery_date", "delivery_destination", "food_price", "delivery_charge"]
    return totals.running_totals_destination(decoded_once(spark, folder, *columns))


def running_totals_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the running charge total of its month and weekday."""
    columns = ["partition", "seq", "delivery_date", "delivery_charge"]
    return totals.running_totals_weekday(decoded_once(spark, folder, *columns))


def running_totals_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the running price total of its date and category."""
    columns = ["partition", "seq", "delivery_date", "food_category", "food_price"]
    return totals.running_totals_category(decoded_once(spark, folder, *columns))


def totals_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per local date, price totals by district against those by category."""
    return totals.totals_consistency_from_orders(decoded_orders(spark, folder))


def totals_revised_after_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Date and district totals that a restart at the stored offsets revised."""
    messages = tables.order_messages(spark, folder)
    stops = tables.checkpoint_offsets(spark, folder)
    orders = decode.decoded_messages(mark_processed(messages, stops), "processed")
    return totals.totals_revised_after_resume(orders, "processed")


def mark_processed(messages: DataFrame, stops: DataFrame) -> DataFrame:
    """Adds ``processed``: true for messages below their partition's stored
    ``next_offset``. A partition missing from ``stops`` has processed nothing.

    ``stops`` holds one row per topic partition, so its size is bounded by the
    partition count of the topic, and it is broadcast.
    """
    s = stops.select(
        F.col("topic").alias("_stop_topic"),
        F.col("partition").cast("int").alias("_stop_partition"),
        F.col("next_offset").alias("_next_offset"),
    )
    joined = messages.join(
        F.broadcast(s),
        (messages["topic"] == s["_stop_topic"]) & (messages["partition"] == s["_stop_partition"]),
        "left",
    )
    return joined.withColumn(
        "processed", F.coalesce(F.col("offset") < F.col("_next_offset"), F.lit(False))
    ).drop("_stop_topic", "_stop_partition", "_next_offset")


def upsert_delivery_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the whole decoded topic into a detail table that starts from the
    stored rows; returns the table."""
    targets = jobs.OrderTargets(new_run_folder(spark, "upsert_delivery_records"))
    return merge_into_detail(spark, decoded(spark, folder), tables.delivery_records(spark, folder), targets)


def merge_into_detail(spark: SparkSession, orders: DataFrame, records: DataFrame, targets: jobs.OrderTargets) -> DataFrame:
    """Merges decoded orders into the detail table of ``targets``, created from
    ``records`` if absent. Merging the same orders again changes nothing."""
    targets.detail_base().create(spark, records)
    candidates = targets.detail_candidates(spark)
    candidates.create(spark)
    candidates.write_batch(detail.message_candidates(orders), candidates.next_batch(spark))
    return targets.read_detail(spark)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order with the time it was valid."""
    return history.order_history(tables.delivery_records(spark, folder), decoded(spark, folder))


def delivery_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id on the topic: insert, update or unchanged in the detail table."""
    return detail.delivery_merge_changes(tables.delivery_records(spark, folder), decoded(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids sent more than once, with first and last arrival and whether they changed."""
    return detail.duplicate_delivery_report(decoded(spark, folder))


def double_counted_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and district, totals over every message against latest messages only."""
    return reports.double_counted_totals(decoded_once(spark, folder))


def late_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per local order date, orders that arrived after the date ended and the longest delay."""
    return reports.late_order_report(decoded(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, messages held, committed position and messages waiting."""
    return reports.consumer_lag(tables.order_messages(spark, folder), tables.checkpoint_offsets(spark, folder))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per decoded order."""
    return documents.search_documents(decoded_orders(spark, folder))


def index_new_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Adds the documents of new order ids to a create-only index that starts from
    the stored documents; returns what was added."""
    index = jobs.OrderTargets(new_run_folder(spark, "index_new_documents")).index_base()
    index.create(spark, tables.indexed_documents(spark, folder))
    held = index.batches(spark).select("doc_id")
    new = documents.index_new_documents(decoded(spark, folder), held)
    added = index.next_batch(spark)
    index.write_batch(new.withColumn("indexed_at", F.lit(None).cast("timestamp")), added)
    return index.batches(spark).filter(F.col("batch_id") == added).select("doc_id", "doc")


def reindex_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fills a fresh index with documents rebuilt from the stored detail table;
    returns its documents."""
    index = jobs.OrderTargets(new_run_folder(spark, "reindex_from_records")).index_base()
    docs = documents.reindex_from_records(tables.delivery_records(spark, folder))
    index.create(spark, docs.withColumn("indexed_at", F.lit(None).cast("timestamp")))
    return index.batches(spark).select("doc_id", "doc")


def index_create_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents whose id arrives again, and whether they match the first message."""
    return documents.index_create_conflicts(decoded(spark, folder), tables.indexed_documents(spark, folder))


def index_detail_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose final document and final detail row disagree."""
    return documents.index_detail_divergence(
        decoded_once(spark, folder),
        tables.delivery_records(spark, folder),
        tables.indexed_documents(spark, folder),
    )


def geocode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order drafts with the coordinates of their address's first geocoder candidate."""
    return enrich.geocode_orders(tables.order_drafts(spark, folder), tables.gazetteer(spark, folder))


def ungeocoded_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Draft addresses without a geocoder candidate, with how many drafts each loses."""
    return enrich.ungeocoded_addresses(tables.order_drafts(spark, folder), tables.gazetteer(spark, folder))


def _published(spark: SparkSession, messages: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_folder(spark, name)}/topic"
    write_topic(messages, path=path)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*messages.columns)


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per local date and district."""
    return demand.daily_orders(decoded_orders(spark, folder))


def district_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual orders per district for the latest four weeks."""
    return demand.district_demand_forecast(stored(daily_orders(spark, folder), "daily_orders"))


def suggest_address_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar known address for each draft address without a candidate."""
    gazetteer = tables.gazetteer(spark, folder)
    missing = enrich.ungeocoded_addresses(tables.order_drafts(spark, folder), gazetteer)
    return suggest.suggest_address_matches(missing, gazetteer)


def order_producer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the order drafts to a fresh topic; returns the messages there."""
    drafts, gazetteer = tables.order_drafts(spark, folder), tables.gazetteer(spark, folder)
    return _published(spark, enrich.order_producer_messages(drafts, gazetteer), "order_producer_job")


def publish_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the stored detail rows to a fresh topic in the producers' wire
    format; returns the messages there."""
    return _published(spark, enrich.publish_orders(tables.delivery_records(spark, folder)), "publish_orders")


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and district, orders and an estimate of distinct users."""
    return approx.approx_distinct_users(decoded_orders(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per food category, estimated median, 90th and 99th percentile prices."""
    return approx.approx_price_quantiles(decoded_orders(spark, folder))


def approx_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Destination addresses that take the largest share of orders."""
    return approx.approx_top_destinations(decoded_once(spark, folder, "delivery_destination"))


def fee_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, the least-squares line of charge against distance."""
    return fees.fee_model_fit(decoded_orders(spark, folder))


def charge_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose charge lies over three root-mean-square residuals from the district line."""
    columns = ["partition", "seq", "delivery_id", "delivery_destination", "delivery_distance", "delivery_charge"]
    return fees.charge_outliers(decoded_once(spark, folder, *columns))


def delivery_hub_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations grouped into k-means delivery hubs."""
    return hubs.delivery_hub_clusters(decoded_orders(spark, folder))
