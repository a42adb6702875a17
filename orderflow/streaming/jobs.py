"""The order job on Structured Streaming.

One source (the order topic, read from the earliest offset with no end) feeds
five outputs, each written so that a replayed micro-batch or a restart changes
nothing:

* a landing table of decoded messages: the only query that reads the topic and
  decodes it, each message once; every other query streams from it;
* the detail table and the search index, from one stateless query that writes
  each micro-batch's per-id candidates (latest and earliest message);
* three total tables, each a ``groupBy().agg()`` in ``update`` mode with
  keyed state that never expires (no watermark, so an order of any age updates
  its own date), written as absolute totals for the changed keys;
* the quarantine table of rejected messages, with their reasons.

Exact copies of a message (same topic, partition and offset) count once, however
late they arrive, because a sum is not idempotent. The landing query keeps the
ranges of offsets it has landed: a range per gap in the topic, not an entry per
message. A broker hands out each offset once, so ``dedupe_copies=False`` skips that
when the source is the broker itself rather than a landed copy of it.

Every query has its own checkpoint folder. Spark commits the source offsets and
the state of each micro-batch there, so a restart resumes where the last
committed micro-batch ended. When checkpoints are lost or decoding rules change,
:func:`rebuild` makes a new generation of all outputs, with checkpoints of its own.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import decode, detail, documents, offsets, totals
from orderflow.schema import (
    DECODED_COLUMNS,
    DECODED_SCHEMA,
    DETAIL_SCHEMA,
    INDEX_SCHEMA,
    MESSAGE_SCHEMA,
    TOTAL_TYPE,
)
from orderflow.session import RECOMMENDED_CONF
from orderflow.sinks import search_index as search_index_sink
from orderflow.sinks.jdbc import JdbcDatabase, JdbcKeyedTable
from orderflow.sinks.tables import BASE_BATCH, BatchTable, LatestByKey, completed_numbers, mark_complete

# Recommended settings that the job makes itself where the session leaves them open: large
# state stays out of executor memory, and the code that decodes messages gets compiled.
OWN_CONF = ("spark.sql.streaming.stateStore.providerClass", "spark.sql.codegen.hugeMethodLimit")

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
LANDED_SCHEMA = T.StructType(
    list(DECODED_SCHEMA.fields)
    + [T.StructField("topic", T.StringType()), T.StructField("broker_ts", T.TimestampType())]
)
# A landed message: envelope, reason and decoded columns; key and value are kept
# only for rejected messages.
CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
    + [f for f in DECODED_SCHEMA.fields if f.name != "partition"]
)
DESTINATION_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("delivery_date", T.DateType()),
        T.StructField("delivery_destination", T.StringType()),
        T.StructField("total_food_price", TOTAL_TYPE),
        T.StructField("total_delivery_charge", TOTAL_TYPE),
    ]
)
WEEKDAY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.StringType()),
        T.StructField("total_delivery_charge", TOTAL_TYPE),
    ]
)
CATEGORY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("delivery_date", T.DateType()),
        T.StructField("food_category", T.StringType()),
        T.StructField("total_food_price", TOTAL_TYPE),
    ]
)

# The three total tables: aggregate, key and schema.
TOTALS = {
    "pay_per_destination": (totals.pay_per_destination, totals.DESTINATION_KEY, DESTINATION_TOTALS_SCHEMA),
    "charge_per_day": (totals.charge_per_day, totals.WEEKDAY_KEY, WEEKDAY_TOTALS_SCHEMA),
    "pay_per_category": (totals.pay_per_category, totals.CATEGORY_KEY, CATEGORY_TOTALS_SCHEMA),
}


def order_stream_source(
    spark: SparkSession,
    path: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka: dict[str, str] | None = None,
    file_glob: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The order topic as an unbounded stream of raw messages with the envelope
    columns (key, value, topic, partition, offset, broker_ts).

    With ``kafka`` (options such as ``kafka.bootstrap.servers`` and
    ``subscribe``) it reads the broker from the earliest offset; otherwise it
    reads Parquet files of landed messages under the folder ``path`` as they
    appear (only the file names matching ``file_glob``, when given). A match that
    is itself a folder of part files, as Spark writes tables, is read whole.
    ``options`` are further reader options, such as ``maxOffsetsPerTrigger`` to
    bound a micro-batch read from the broker.
    """
    if kafka is not None:
        settings = {"startingOffsets": "earliest", **kafka, **(options or {})}
        raw = spark.readStream.format("kafka").options(**settings).load()
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            F.col("timestamp").alias("broker_ts"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        matches = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{file_glob}")
        found = matches.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(matches)
        if any(status.isDirectory() for status in found or []):
            return reader.parquet(f"{path}/{file_glob}")
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def _candidate_schema(spark: SparkSession, latest: bool) -> T.StructType:
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    return detail.message_candidates(empty, latest=latest).schema


@dataclass
class OrderTargets:
    """Where the order job keeps its outputs and checkpoints.

    Each rebuild of the outputs is a generation in a folder of its own. The ``read_``
    methods and :func:`start_order_job` use the newest complete one.
    """

    root: str
    generation: int = 0

    def path(self, name: str) -> str:
        home = os.path.join(self.root, f"generation={self.generation}") if self.generation else self.root
        return os.path.join(home, name)

    def checkpoint(self, query: str) -> str:
        return self.path(os.path.join("_checkpoints", query))

    def current(self, spark: SparkSession) -> OrderTargets:
        """The targets of the newest complete generation."""
        return replace(self, generation=max(completed_numbers(spark, self.root, "generation="), default=0))

    def detail_base(self) -> BatchTable:
        return BatchTable(self.path("delivery_information/base"), DETAIL_SCHEMA)

    def detail_candidates(self, spark: SparkSession) -> BatchTable:
        return BatchTable(self.path("delivery_information/candidates"), _candidate_schema(spark, True))

    def index_base(self) -> BatchTable:
        return BatchTable(self.path("delivery_index/base"), INDEX_SCHEMA)

    def index_candidates(self, spark: SparkSession) -> BatchTable:
        return BatchTable(self.path("delivery_index/candidates"), _candidate_schema(spark, False))

    def totals(self, name: str) -> LatestByKey:
        _, keys, schema = TOTALS[name]
        return LatestByKey(self.path(name), schema, keys)

    def landing(self) -> BatchTable:
        return BatchTable(self.path("landed_orders"), CLASSIFIED_SCHEMA)

    def landed_offsets(self) -> BatchTable:
        return BatchTable(self.path("landed_offsets"), offsets.RANGE_SCHEMA)

    def quarantine(self) -> BatchTable:
        return BatchTable(self.path("quarantine"), REJECT_SCHEMA)

    def recovered(self, spark: SparkSession) -> DataFrame:
        """Landed messages that :func:`recover_unknown_fields` added."""
        return self.landing().batches(spark).filter(F.col("batch_id") < BASE_BATCH)

    # Current content of each output.

    def read_detail(self, spark: SparkSession) -> DataFrame:
        self = self.current(spark)
        merged = detail.merge_candidates(self.detail_candidates(spark).batches(spark).drop("batch_id"))
        latest = detail.detail_rows(detail.chosen_messages(merged))
        base = self.detail_base().batches(spark).drop("batch_id")
        kept = base.join(latest.select("delivery_id"), on="delivery_id", how="left_anti")
        return latest.unionByName(kept)

    def read_index(self, spark: SparkSession) -> DataFrame:
        self = self.current(spark)
        base = self.index_base().batches(spark).drop("batch_id")
        merged = detail.merge_candidates(
            self.index_candidates(spark).batches(spark).drop("batch_id"), latest=False
        )
        first = detail.chosen_messages(merged)
        new = first.join(
            base.select(F.col("doc_id").alias("delivery_id")), on="delivery_id", how="left_anti"
        ).select(
            F.col("delivery_id").alias("doc_id"),
            documents.document().alias("doc"),
            F.lit(None).cast("timestamp").alias("indexed_at"),
        )
        return base.select("doc_id", "doc", "indexed_at").unionByName(new)

    def read_totals(self, spark: SparkSession, name: str) -> DataFrame:
        return self.current(spark).totals(name).read(spark)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        self = self.current(spark)
        message = ["topic", "partition", "offset"]
        rows = self.quarantine().batches(spark).dropDuplicates(message)
        rows = rows.join(self.recovered(spark).select(*message), message, "left_anti")
        return rows.select("partition", "offset", "key", "value", "reason")

    def read_landing(self, spark: SparkSession) -> DataFrame:
        rows = self.current(spark).landing().batches(spark)
        return rows.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def jdbc_tables(db: JdbcDatabase) -> dict[str, JdbcKeyedTable]:
    """The four keyed tables of the order job in a relational database."""
    tables = {"delivery_information": JdbcKeyedTable(db, "delivery_information", DETAIL_SCHEMA, ["delivery_id"])}
    for name, (_, keys, schema) in TOTALS.items():
        tables[name] = JdbcKeyedTable(db, name, schema, keys)
    return tables


def _jdbc_arrivals(db: JdbcDatabase) -> JdbcKeyedTable:
    """Every valid message as it arrived, with the broker time in microseconds."""
    fields = [f for f in LANDED_SCHEMA.fields if f.name not in ("topic", "broker_ts")]
    schema = T.StructType([*fields, T.StructField("broker_micros", T.LongType())])
    return JdbcKeyedTable(db, "order_arrivals", schema, ["delivery_id", "partition", "seq"])


def create_jdbc_tables(db: JdbcDatabase, stored_records: DataFrame | None = None) -> None:
    """Creates the keyed tables if absent, once, before the streams start, and adds the
    ``stored_records`` that the detail table doesn't hold yet."""
    tables = jdbc_tables(db)
    for table in [*tables.values(), _jdbc_arrivals(db)]:
        table.create()
    if stored_records is not None:
        held = tables["delivery_information"].read().select("delivery_id")
        tables["delivery_information"].upsert(stored_records.join(held, "delivery_id", "left_anti"), 0)


def upsert_jdbc_orders(db: JdbcDatabase, orders: DataFrame, batch_id: int) -> None:
    """Brings the database's detail table up to date with a batch of decoded messages.

    The messages are noted in ``order_arrivals`` first. The latest of all that are noted
    for an order decides its row, so a message never replaces a later one, whichever batch
    brings it, and a replayed batch changes nothing.
    """
    noted = _jdbc_arrivals(db)

    def write(batch: str) -> None:
        messages = noted.read_like(batch, "delivery_id").withColumn("broker_ts", F.timestamp_micros("broker_micros"))
        rows = detail.detail_rows(detail.latest_messages(messages))
        jdbc_tables(db)["delivery_information"].upsert(rows, batch_id)

    noted.upsert(orders.withColumn("broker_micros", F.unix_micros("broker_ts")), batch_id, write)


def create_tables(
    spark: SparkSession,
    targets: OrderTargets,
    stored_records: DataFrame | None = None,
    stored_index: DataFrame | None = None,
) -> None:
    """Creates every keyed output table that is absent, once, before the streams
    start; the detail table and the index start from their stored content."""
    targets.landing().create(spark)
    targets.landed_offsets().create(spark)
    targets.quarantine().create(spark)
    targets.detail_base().create(spark, stored_records)
    targets.detail_candidates(spark).create(spark)
    targets.index_base().create(spark, stored_index)
    targets.index_candidates(spark).create(spark)
    write_index_mapping(spark, targets)
    for name in TOTALS:
        targets.totals(name).create(spark)


def compact_tables(spark: SparkSession, targets: OrderTargets) -> None:
    """Snapshots the detail candidates, index candidates and total tables up to
    their newest batch, so reads stay fast however long the job has run. Safe to
    run while the streams write newer batches."""
    targets = targets.current(spark)
    targets.detail_candidates(spark).compact(spark, lambda rows: detail.merge_candidates(rows.drop("batch_id")))
    targets.index_candidates(spark).compact(
        spark, lambda rows: detail.merge_candidates(rows.drop("batch_id"), latest=False)
    )
    for name in TOTALS:
        targets.totals(name).compact(spark)


def write_index_mapping(spark: SparkSession, targets: OrderTargets) -> None:
    """Stores the index mapping (location as a geo point, deliveryDate as a local
    date-time) beside the file-backed index, for whoever loads it into a search
    engine."""
    text = json.dumps({"mappings": documents.INDEX_MAPPING})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(
        targets.path("delivery_index/_mapping")
    )


def classified_rows(source: DataFrame, dedupe_copies: bool) -> DataFrame:
    """Every message with its decoded columns and rejection reason. The raw key
    and value are kept only for rejected messages."""
    rejected = F.col("reason").isNotNull()
    rows = decode.classify_messages(source).select(
        "topic",
        "partition",
        "offset",
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("value")).alias("value"),
        "broker_ts",
        "reason",
        *[c for c in DECODED_COLUMNS if c != "partition"],
    )
    if dedupe_copies:
        rows = rows.dropDuplicates(["topic", "partition", "offset"])
    return rows


def valid_rows(rows: DataFrame) -> DataFrame:
    """Decoded orders among classified messages, with topic and broker time."""
    return rows.filter(F.col("reason").isNull()).select(*LANDED_SCHEMA.fieldNames())


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rejected messages among classified messages, with their reasons."""
    return rows.filter(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames())


def _set_own_conf(spark: SparkSession) -> None:
    for name in OWN_CONF:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, RECOMMENDED_CONF[name])


def _start(stream, targets: OrderTargets, name: str, trigger: dict) -> StreamingQuery:
    return (
        stream.option("checkpointLocation", targets.checkpoint(name))
        .trigger(**trigger)
        .queryName(f"{name}_{abs(hash(targets.root)) % 10**8}")
        .start()
    )


def land_messages(
    spark: SparkSession, targets: OrderTargets, messages: DataFrame, batch_id: int, dedupe_copies: bool = True
) -> None:
    """Decodes the messages of one batch into the landing table, each message once.

    A batch that is there already was written by an earlier attempt and stays as it is,
    since other queries may have read it. Its offsets are then noted (again).
    """
    landing, noted = targets.landing(), targets.landed_offsets()
    before = noted.batch(spark, noted.newest_before(spark, batch_id)) if dedupe_copies else None
    if not landing.has_batch(spark, batch_id):
        if dedupe_copies:
            new = offsets.outside_ranges(messages, before)
            copied = offsets.copied_offsets(new).persist()
            try:
                copied.count()  # its size is then known, so a small one is broadcast
                landing.write_batch(classified_rows(offsets.distinct_messages(new, copied), False), batch_id)
            finally:
                copied.unpersist()
        else:
            landing.write_batch(classified_rows(messages, False), batch_id)
    if dedupe_copies:
        landed = offsets.offset_ranges(landing.batch(spark, batch_id))
        noted.write_batch(offsets.merged_ranges(before.unionByName(landed)).coalesce(1), batch_id)


def recover_unknown_fields(spark: SparkSession, targets: OrderTargets) -> DataFrame:
    """Decodes the messages that were rejected for an unknown field again, now ignoring
    such fields, and lands those that are valid; returns all that were recovered so far.

    The output queries add them like newly arrived messages, and they leave the
    quarantine. Messages that an earlier recovery landed are left out, so each counts once.
    """
    targets = targets.current(spark)
    landing, message = targets.landing(), ["topic", "partition", "offset"]
    rejected = landing.batches(spark).filter(F.col("reason") == "unknown_field")
    waiting = rejected.join(targets.recovered(spark).select(*message), message, "left_anti")
    again = decode.classify_messages(waiting, ignore_unknown=True).filter(F.col("reason").isNull())
    again = again.withColumns({name: F.lit(None).cast("string") for name in ("key", "value")})
    landing.write_batch(again, landing.oldest_batch(spark) - 1)
    return targets.recovered(spark)


def start_landing_query(
    spark: SparkSession, source: DataFrame, targets: OrderTargets, trigger: dict, dedupe_copies: bool = True
) -> StreamingQuery:
    """Decodes each message of the topic once into the landing table.

    Exact copies are dropped here, so nothing downstream needs state for them.
    """
    write = lambda batch, batch_id: land_messages(spark, targets, batch, batch_id, dedupe_copies)
    return _start(source.writeStream.foreachBatch(write), targets, "landing", trigger)


def landed_stream(spark: SparkSession, targets: OrderTargets) -> DataFrame:
    """The landing table as a stream of rows. Files of any age are read, so a query that
    was stopped for long misses nothing."""
    reader = spark.readStream.schema(targets.landing().stored_schema()).option("maxFileAge", "36500d")
    return reader.parquet(targets.landing().path).drop("batch_id")


def start_quarantine_query(spark: SparkSession, targets: OrderTargets, trigger: dict) -> StreamingQuery:
    """Writes rejected messages, with their reasons, to the quarantine table."""
    table = targets.quarantine()
    rows = rejected_rows(landed_stream(spark, targets))
    return _start(rows.writeStream.foreachBatch(table.write_batch), targets, "quarantine", trigger)


def start_records_query(
    spark: SparkSession,
    targets: OrderTargets,
    trigger: dict,
    detail_table: bool = True,
    index: bool = True,
    jdbc: JdbcDatabase | None = None,
    search_url: str | None = None,
    search_index: str = "delivery",
) -> StreamingQuery:
    """Stateless query for the detail table and the index.

    Each micro-batch writes its per-id candidates (latest and earliest
    message); candidates merge associatively, so replays change nothing and
    the query keeps no state besides its offsets. With ``jdbc``, the database's
    detail table is kept current too; with
    ``search_url``, each batch's first document per id is sent to the search
    engine as a create-only write.
    """
    detail_out = targets.detail_candidates(spark)
    index_out = targets.index_candidates(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Dealt out and sorted once, for every choice among an order's messages below.
        counted = detail.counted_messages(batch).persist()
        batch = counted.drop("messages")
        try:
            if detail_table:
                detail_out.write_batch(detail.counted_candidates(counted, latest=True), batch_id)
                if jdbc is not None:
                    upsert_jdbc_orders(jdbc, batch, batch_id)
            if index:
                index_out.write_batch(detail.counted_candidates(counted, latest=False), batch_id)
                if search_url is not None:
                    first = detail.earliest_messages(batch)
                    docs = first.select(F.col("delivery_id").alias("doc_id"), documents.document().alias("doc"))
                    search_index_sink.index_documents(docs, search_url, search_index)
        finally:
            counted.unpersist()

    rows = valid_rows(landed_stream(spark, targets))
    return _start(rows.writeStream.foreachBatch(write), targets, "records", trigger)


def start_on_orders(spark: SparkSession, targets: OrderTargets, name: str, write, trigger: dict) -> StreamingQuery:
    """Calls ``write`` with each micro-batch of landed orders and its number."""
    rows = valid_rows(landed_stream(spark, targets))
    return _start(rows.writeStream.foreachBatch(write), targets, name, trigger)


def start_totals_query(
    spark: SparkSession, targets: OrderTargets, name: str, trigger: dict, jdbc: JdbcDatabase | None = None
) -> StreamingQuery:
    """Keeps one total table up to date: keyed state without expiry, and each
    micro-batch writes the absolute totals of the keys it changed (also upserted
    into the database's table with ``jdbc``)."""
    aggregate, _, _ = TOTALS[name]
    table = targets.totals(name)
    table_db = jdbc_tables(jdbc)[name] if jdbc is not None else None
    changed = aggregate(valid_rows(landed_stream(spark, targets)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.write_batch(batch, batch_id)
            if table_db is not None:
                table_db.upsert(batch, batch_id)
        finally:
            batch.unpersist()

    return _start(changed.writeStream.outputMode("update").foreachBatch(write), targets, name, trigger)


ALL_OUTPUTS = ("quarantine", "records", "pay_per_destination", "charge_per_day", "pay_per_category")


def start_order_job(
    spark: SparkSession,
    source: DataFrame,
    targets: OrderTargets,
    trigger: dict,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
    dedupe_copies: bool = True,
    records: dict | None = None,
    jdbc: JdbcDatabase | None = None,
) -> list[StreamingQuery]:
    """Starts the order job: the landing query on ``source``, then one query per
    output on the landing table.

    With ``availableNow`` the landing query first runs until it has caught up,
    so the outputs see every message; with other triggers all queries run side
    by side and the outputs follow the landing table as it grows. With
    ``jdbc``, the detail and total tables are also kept in that database (create
    them first with :func:`create_jdbc_tables`).
    """
    _set_own_conf(spark)
    targets = targets.current(spark)
    landing = start_landing_query(spark, source, targets, trigger, dedupe_copies)
    if trigger.get("availableNow"):
        run_until_caught_up([landing])
    return [landing, *start_output_queries(spark, targets, trigger, outputs, records, jdbc)]


def start_output_queries(
    spark: SparkSession,
    targets: OrderTargets,
    trigger: dict,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
    records: dict | None = None,
    jdbc: JdbcDatabase | None = None,
) -> list[StreamingQuery]:
    """Starts the queries that keep the outputs current from the landing table."""
    _set_own_conf(spark)
    started = []
    for name in outputs:
        if name == "quarantine":
            started.append(start_quarantine_query(spark, targets, trigger))
        elif name == "records":
            started.append(start_records_query(spark, targets, trigger, jdbc=jdbc, **(records or {})))
        else:
            started.append(start_totals_query(spark, targets, name, trigger, jdbc=jdbc))
    return started


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Waits for queries started with ``availableNow`` to finish, and raises the
    first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def rebuild(
    spark: SparkSession,
    messages: DataFrame,
    targets: OrderTargets,
    stored_records: DataFrame | None = None,
    stored_index: DataFrame | None = None,
) -> None:
    """Rebuilds all outputs from ``messages`` as a new generation, which readers see once
    it is complete.

    For a job that has lost its checkpoints, or after a change of decoding rules. Stop the
    job's queries before. Started again, it goes on from the new generation, reads its
    source from the beginning, and adds only messages that were not in ``messages``.
    ``stored_records`` and ``stored_index`` are what the detail table and the index held
    before the first message.
    """
    _set_own_conf(spark)
    used = completed_numbers(spark, targets.root, "generation=", complete=False)
    fresh = replace(targets, generation=max(used, default=0) + 1)
    create_tables(spark, fresh, stored_records, stored_index)
    land_messages(spark, fresh, messages, BASE_BATCH)
    run_until_caught_up(start_output_queries(spark, fresh, {"availableNow": True}))
    mark_complete(spark, fresh.path(""))
