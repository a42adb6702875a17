"""The order job's keyed tables kept in a relational database over JDBC,
checked against embedded, in-memory Derby (no server)."""

import uuid

import pytest
from pyspark.sql import functions as F

from orderflow.__main__ import main
from orderflow.operators import decode
from orderflow.plans import batch, streams
from orderflow.sinks.jdbc import JdbcDatabase, JdbcKeyedTable, on_conflict_sql
from orderflow.sources import tables
from orderflow.streaming import jobs
from tests.compare import same_rows


def _db(spark):
    return JdbcDatabase(spark, f"jdbc:derby:memory:orders_{uuid.uuid4().hex[:8]};create=true")


def _totals(spark, *values):
    return spark.createDataFrame(list(values), "month int, day string, v int").select(
        "month", "day", F.col("v").cast("decimal(38,6)").alias("total_delivery_charge")
    )


def test_upsert_replaces_and_inserts(spark):
    db = _db(spark)
    table = JdbcKeyedTable(db, "charge_per_day", jobs.WEEKDAY_TOTALS_SCHEMA, ["month", "day"])
    table.create()
    table.create()
    table.upsert(_totals(spark, (1, "monday", 5), (2, "friday", 1), (2, "friday ", 3)), 0)
    table.upsert(_totals(spark, (1, "monday", 7)), 1)
    table.upsert(_totals(spark, (1, "monday", 7)), 1)
    got = sorted((r.month, r.day, int(r.total_delivery_charge)) for r in table.read().collect())
    assert got == [(1, "monday", 7), (2, "friday", 1), (2, "friday ", 3)]


def test_failed_writes_are_tried_again(spark, monkeypatch):
    db = _db(spark)
    failures, execute = [3], db.execute

    def flaky(sql, **kwargs):
        if sql.startswith("MERGE") and failures[0]:
            failures[0] -= 1
            raise ConnectionError("made up")
        execute(sql, **kwargs)

    monkeypatch.setattr(db, "execute", flaky)
    table = JdbcKeyedTable(db, "charge_per_day", jobs.WEEKDAY_TOTALS_SCHEMA, ["month", "day"])
    table.create()
    table.upsert(_totals(spark, (1, "monday", 5)), 0)
    assert table.read().count() == 1
    failures[0] = 100
    table.retries = 1
    with pytest.raises(ConnectionError):
        table.upsert(_totals(spark, (1, "monday", 6)), 1)


def test_upsert_statement_can_be_chosen(spark):
    sql = on_conflict_sql("charge_per_day", "new", jobs.WEEKDAY_TOTALS_SCHEMA, ["month", "day"])
    assert sql.endswith('ON CONFLICT ("month", "day") DO UPDATE SET "total_delivery_charge" = EXCLUDED."total_delivery_charge"')
    assert 'SELECT "month", "day", "total_delivery_charge" FROM "new"' in sql


def test_a_later_batch_never_brings_back_an_older_message(spark, odd):
    db = _db(spark)
    jobs.create_jdbc_tables(db, tables.delivery_records(spark, odd))
    orders = decode.decoded_messages(tables.order_messages(spark, odd)).persist()
    middle = orders.agg(F.percentile_approx("seq", 0.5)).first()[0]
    for number, part in enumerate([orders.filter(F.col("seq") >= middle), orders.filter(F.col("seq") < middle)] * 2):
        jobs.upsert_jdbc_orders(db, part, number % 2)
    found = jobs.jdbc_tables(db)["delivery_information"].read()
    assert same_rows(found.collect(), batch.upsert_delivery_records(spark, odd).collect()) == []


def test_command_line_feeds_the_database(spark, sf0001, tmp_path):
    db = _db(spark)
    main(["stream", "--tables", sf0001, "--out", str(tmp_path), "--once", "--jdbc-url", db.url])
    found = jobs.jdbc_tables(db)["delivery_information"].read()
    assert same_rows(found.collect(), batch.upsert_delivery_records(spark, sf0001).collect()) == []


def test_stream_job_keeps_database_tables(spark, odd):
    db = _db(spark)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        streams.run_database_outputs(spark, odd, db)
        found = {name: table.read().collect() for name, table in jobs.jdbc_tables(db).items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for name in jobs.TOTALS:
        assert same_rows(found[name], getattr(batch, name)(spark, odd).collect()) == [], name
    assert same_rows(found["delivery_information"], batch.upsert_delivery_records(spark, odd).collect()) == []
