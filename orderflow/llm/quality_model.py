"""Ordinal quality classifier: one text score and ordered thresholds between grades.

A cumulative-link model gives P(grade >= k) = sigmoid(score - threshold k). All
grades share the hashed text weights, so few ratings of one grade still profit from
the others. The expected grade ranks documents; the tail probability selects them.

A text's features are the shapes of its words, hashed words, and repetition: how
often a word equals one of the two before it. They count as shares of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.ftrl import Ftrl, labelled_sample
from orderflow.llm.text_arrays import Words, lower_ascii, pieces

BUCKETS = 1 << 16
SAMPLE_ROWS = 6000
STEPS = 24_000
#: Feature shares of a text; this brings them near 1.
SCALE = 10.0
#: Documents are kept when P(grade >= 1) reaches this.
KEEP = 0.5

# Classes of bytes: 0 ends a word, then lower case and non-ASCII, upper case,
# digits, sentence punctuation, other symbols.
_CLASS = np.ones(256, np.uint8)
_CLASS[:128] = [
    0 if b == 32 or 9 <= b <= 13 else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 if chr(b) in ".,;:'\"!?()-" else 5
    for b in range(128)
]
_NO_WORD = np.zeros(256, bool)
_NO_WORD[0] = True


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Feature buckets of texts, in runs of texts: the first text, a row of buckets
    per kind of feature with one entry a word, and where each text's words start."""
    for first, data, offsets in pieces(column):
        words = Words(lower_ascii(data), offsets)
        hashes = words.hashes()
        classes = _CLASS[data]
        turn = np.ones(len(data), bool)
        turn[1:] = classes[1:] != classes[:-1]
        turn[offsets[:-1][offsets[:-1] < len(data)]] = True
        shapes = Words(classes[turn], np.concatenate([[0], np.cumsum(turn)])[offsets], _NO_WORD).hashes()
        number = np.arange(len(hashes)) - np.repeat(words.at[:-1], np.diff(words.at))
        again = np.zeros(len(hashes), np.int64)
        for back in (2, 1):
            again[back:][(hashes[back:] == hashes[:-back]) & (number[back:] >= back)] = back
        half = BUCKETS // 2
        kinds = [again, 3 + (shapes >> np.uint64(33)).astype(np.int64) % (half - 3), half + (hashes >> np.uint64(33)).astype(np.int64) % half]
        yield first, np.stack(kinds), words.at


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, kinds, at in text_features(batch["text"]):
            for k in range(len(at) - 1):
                bucket, count = np.unique(kinds[:, at[k] : at[k + 1]], return_counts=True)
                found.append((bucket.astype("<i4").tobytes(), count.astype("<i4").tobytes()))
        arrays = [batch["doc_id"], batch["grade"], *[pa.array(x, pa.binary()) for x in zip(*found)]] if found else []
        if found:
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "grade", "bucket", "count"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_grades(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Weights per bucket and the ascending thresholds between grades.

    ``ratings`` has ``doc_id`` and ``grade``, counted from 0. Without ratings every
    document gets the lowest threshold's benefit of the doubt and is kept.
    """
    sample = labelled_sample(ratings.select("doc_id", F.col("grade").cast("int").alias("grade")), "grade", sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = texts.select("doc_id", "grade", "text").mapInArrow(_sampled_features, "doc_id long, grade int, bucket binary, count binary")
    examples = []
    for r in sorted(rows.collect(), key=lambda r: r.doc_id):
        bucket, count = np.frombuffer(r.bucket, "<i4"), np.frombuffer(r["count"], "<i4")
        examples.append((r.grade, bucket, SCALE * count / max(1, count.sum())))
    return _fit(examples)


def _fit(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    top = max([grade for grade, _, _ in examples], default=0)
    thresholds = np.linspace(-1.0, 0.0, max(1, top))
    model, order = Ftrl(BUCKETS, 1, rate=0.5, l1=0.2, l2=0.01), np.random.default_rng(3)
    for step in range(-(-STEPS // max(1, len(examples)))):
        for k in order.permutation(len(examples)):
            grade, bucket, value = examples[k]
            # Every threshold is a yes-or-no question about the same score.
            error = _sigmoid(value @ model.weights(bucket)[:, 0] - thresholds) - (grade > np.arange(len(thresholds)))
            thresholds = np.maximum.accumulate(thresholds + 0.05 / (1 + step) * error)
            model.update(bucket, value[:, None] * error.sum())
    return model.weights()[:, 0].astype(np.float32), thresholds


def _tails(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """P(grade >= k) of each text, a column for every k from 1."""
    weights, thresholds = model
    scores = np.zeros(len(texts))
    for first, kinds, at in text_features(texts):
        sums = np.concatenate([[0.0], np.cumsum(weights[kinds].sum(0, dtype=np.float64))])
        shares = (sums[at[1:]] - sums[at[:-1]]) / (len(kinds) * np.maximum(1, np.diff(at)))
        scores[first : first + len(at) - 1] = SCALE * shares
    return _sigmoid(scores[:, None] - thresholds)


def grade_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``p_usable`` (the grade is 1 or more) and
    ``kept`` of every row. Null and empty texts have no features and score 0."""

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tail = _tails(batch["text"], model)
            arrays = [batch["doc_id"], pa.array(tail.sum(1)), pa.array(tail[:, 0])]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "expected_grade", "p_usable"])

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    graded = docs.mapInArrow(grade, "doc_id long, expected_grade double, p_usable double")
    return graded.withColumn("kept", F.col("p_usable") >= KEEP)


def usable_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The rows of ``docs``, as they are, whose grade is likely 1 or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_tails(batch["text"], model)[:, 0] >= KEEP))

    return docs.mapInArrow(keep, docs.schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Graded ratings from the two labels: 0 is poor text, 1 is good text with toxic
    words, 2 is good. Rows without a quality label have no grade."""
    return labels.selectExpr("doc_id", "case when quality = 0 then 0 when quality = 1 then if(toxic = 1, 1, 2) end as grade")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document and whether the classifier keeps it."""
    docs, labels = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "labels"))
    return grade_documents(docs, fit_grades(docs, ratings_of(labels)))
