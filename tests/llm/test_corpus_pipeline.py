"""The corpus pipeline end to end: every stage acts on what the one before kept."""

import corpus_pipeline
from orderflow.llm.workspace import Workspace


def test_stages_keep_the_document_columns(spark, sf001):
    space = Workspace(spark, "test")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = space.store(stage(spark, docs, sf001), str(number))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.7 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_stages_take_an_empty_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
