"""Command line for the order jobs.

    python -m orderflow list
    python -m orderflow batch pay_per_destination --tables DIR --out DIR
    python -m orderflow stream --tables DIR --out DIR [--once] [--trigger-seconds 30]
    python -m orderflow stream --kafka-servers HOST:PORT --topic food-orders --out DIR
    python -m orderflow stream --tables DIR --out DIR --jdbc-url URL --search-url URL
    python -m orderflow compact --out DIR

``batch`` runs one job over the tables in ``--tables`` and writes its result as
Parquet. ``stream`` runs the whole order job: it reads the topic (landed
``order_messages`` files under ``--tables``, or a Kafka topic) and keeps the
landing, quarantine, detail, index and total tables under ``--out`` current.
With ``--jdbc-url`` it also keeps the detail and total tables in that database, and
with ``--search-url`` it sends each order's first document to that search engine.
With ``--once`` it stops when it has caught up. It creates the output tables
on its first run and resumes from its checkpoints after that. ``compact``
snapshots the keyed tables under ``--out`` so reads stay fast; it can run while
the stream job runs.
"""

from __future__ import annotations

import argparse
import inspect

from orderflow.plans import batch
from orderflow.session import build_session
from orderflow.sinks.jdbc import UPSERTS, JdbcDatabase
from orderflow.sources import tables
from orderflow.streaming import jobs


def batch_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
        and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    b = sub.add_parser("batch", help="run one batch job")
    b.add_argument("job")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    s = sub.add_parser("stream", help="run the streaming order job")
    s.add_argument("--tables", help="folder with order_messages files (and stored tables)")
    s.add_argument("--kafka-servers")
    s.add_argument("--topic", default="food-orders")
    s.add_argument("--out", required=True)
    s.add_argument("--once", action="store_true", help="stop when caught up")
    s.add_argument("--trigger-seconds", type=int, default=30)
    s.add_argument("--keep-copies", action="store_true", help="skip dropping exact copies of messages in files; a broker has none")
    s.add_argument("--jdbc-url", help="database that also keeps the detail and total tables")
    s.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE", help="connection property, such as user=orders")
    s.add_argument("--jdbc-upsert", choices=sorted(UPSERTS), default="merge", help="upsert statement that the database knows")
    s.add_argument("--search-url", help="search engine that also gets each order's first document")
    s.add_argument("--search-index", default="delivery")
    c = sub.add_parser("compact", help="snapshot the keyed output tables")
    c.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(batch_jobs()):
            print(name)
        return

    spark = build_session(app_name=f"orderflow-{args.command}")
    if args.command == "batch":
        job = batch_jobs()[args.job]
        job(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return
    if args.command == "compact":
        jobs.compact_tables(spark, jobs.OrderTargets(args.out))
        return

    targets = jobs.OrderTargets(args.out)
    stored_records = tables.delivery_records(spark, args.tables) if args.tables else None
    stored_index = tables.indexed_documents(spark, args.tables) if args.tables else None
    jobs.create_tables(spark, targets, stored_records, stored_index)
    if args.kafka_servers:
        source = jobs.order_stream_source(
            spark, kafka={"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}
        )
    else:
        source = jobs.order_stream_source(spark, args.tables, file_glob="order_messages.parquet")
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    db = None
    if args.jdbc_url:
        options = dict(option.split("=", 1) for option in args.jdbc_option)
        db = JdbcDatabase(spark, args.jdbc_url, options, UPSERTS[args.jdbc_upsert])
        jobs.create_jdbc_tables(db, stored_records)
    search = {"search_url": args.search_url, "search_index": args.search_index}
    dedupe = not (args.keep_copies or args.kafka_servers)
    queries = jobs.start_order_job(spark, source, targets, trigger, dedupe_copies=dedupe, records=search, jdbc=db)
    if args.once:
        jobs.run_until_caught_up(queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
