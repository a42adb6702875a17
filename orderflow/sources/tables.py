"""Batch readers for the tables the order jobs read.

Every table is one Parquet dataset in a folder, named ``<table>.parquet``. The
readers apply the declared schema instead of inferring one, so a file whose
types drift fails loudly, and the Parquet scan only reads the columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderflow.schema import (
    CHECKPOINT_OFFSETS_SCHEMA,
    DETAIL_SCHEMA,
    DRAFT_SCHEMA,
    GAZETTEER_SCHEMA,
    INDEX_SCHEMA,
    MESSAGE_SCHEMA,
)

TABLE_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "order_messages_next": MESSAGE_SCHEMA,
    "order_drafts": DRAFT_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "delivery_records": DETAIL_SCHEMA,
    "indexed_documents": INDEX_SCHEMA,
    "checkpoint_offsets": CHECKPOINT_OFFSETS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Where the table ``name`` lives in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The order topic as landed rows (envelope columns)."""
    return read_table(spark, folder, "order_messages")


def order_messages_next(spark: SparkSession, folder: str) -> DataFrame:
    """What reached the topic after order_messages was landed."""
    return read_table(spark, folder, "order_messages_next")


def order_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders before geocoding and publishing."""
    return read_table(spark, folder, "order_drafts")


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoder candidates per exact address."""
    return read_table(spark, folder, "gazetteer")


def delivery_records(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed detail table as stored before a run."""
    return read_table(spark, folder, "delivery_records")


def indexed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents as stored before a run."""
    return read_table(spark, folder, "indexed_documents")


def checkpoint_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Where an earlier run of the order stream stopped, per partition."""
    return read_table(spark, folder, "checkpoint_offsets")
