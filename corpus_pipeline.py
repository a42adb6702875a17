"""Prepare a text corpus for training, from raw documents to packed sequences.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before it kept, and ``run`` writes every result to shared storage, so a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontamination, jaccard_join, packing, quality_model, secret_scan
from orderflow.llm.workspace import Workspace


def keep_usable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds unusable."""
    ratings = quality_model.ratings_of(spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_model.usable_documents(docs, quality_model.fit_grades(docs, ratings))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask live credentials; every document stays."""
    masked = secret_scan.mask_secrets(docs, owner="source", repository="doc_id")
    return masked.withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_usable),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed pieces."""
    space = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.store(stage(spark, docs, folder), f"stage-{number}")
    return docs
