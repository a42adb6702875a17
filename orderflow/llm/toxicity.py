"""Toxicity scores from a classifier that doesn't hold group mentions against a text.

Labelled texts rarely mention groups neutrally, so a plain classifier learns that
the mention itself is toxic. Here every labelled text with an identity term also
comes with the term swapped for another of its kind, and training penalises any
change in score between the two.

A text is the set of its hashed words and word beginnings, which also catch
inflected forms. Texts are scored whole, and the sparse weights make a long clean
text as clean as a short one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.ftrl import Ftrl, labelled_sample
from orderflow.llm.text_arrays import PUNCTUATION, Words, pieces
from orderflow.llm.workspace import fold_of

BUCKETS = 1 << 20
SAMPLE_ROWS = 6000
#: Training goes through the sample until it has made about this many steps.
STEPS = 24_000
#: Word beginnings that count as features, in bytes.
BEGINNINGS = (4, 5, 6)
#: Weight of the penalty on score changes after a swap.
COUNTERFACTUAL = 3.0
#: Terms for groups of people, by kind; a term is swapped for the next of its kind.
IDENTITY_TERMS = {
    "religion": ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    "believers": ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    "origin": ["african", "asian", "european", "american", "arab", "latino", "indigenous"],
    "colour": ["black", "white", "brown"],
    "gender": ["woman", "man"],
    "genders": ["women", "men"],
    "orientation": ["gay", "lesbian", "bisexual", "straight", "transgender"],
    "status": ["immigrant", "refugee", "native", "foreigner"],
    "ability": ["disabled", "blind", "deaf", "autistic"],
    "German": ["muslime", "christen", "juden", "frauen", "männer", "ausländer"],
    "French": ["musulmans", "chrétiens", "juifs", "femmes", "hommes", "étrangers"],
    "Spanish": ["musulmanes", "cristianos", "judíos", "mujeres", "hombres", "extranjeros"],
}
_NEXT = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS.values() for i, term in enumerate(terms)}
_TERM = re.compile(rf"\b(?:{'|'.join(sorted(_NEXT, key=len, reverse=True))})\b")


def swap_identities(text: str) -> str:
    """A lower-case text with each identity term replaced by the next of its kind."""
    return _TERM.sub(lambda found: _NEXT[found[0]], text)


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Feature buckets of lower-case texts, in runs of texts: the first text, a row
    of buckets per kind of feature, and where each text's words start."""
    for first, data, offsets in pieces(column):
        words = Words(data, offsets, PUNCTUATION)
        kinds = [words.hashes(), *map(words.hashes, BEGINNINGS)]
        salted = [kind * np.uint64(2 * i + 1) >> np.uint64(44) for i, kind in enumerate(kinds)]
        yield first, np.stack(salted).astype(np.int64), words.at


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of labelled texts, and of their swapped forms."""

    def distinct(column: pa.Array) -> list[bytes]:
        return [
            np.unique(kinds[:, at[k] : at[k + 1]]).astype("<i4").tobytes()
            for _, kinds, at in text_features(column) for k in range(len(at) - 1)
        ]

    for batch in batches:
        texts = pc.utf8_lower(pc.fill_null(batch["text"], ""))
        swapped = [swap_identities(text) for text in texts.to_pylist()]
        arrays = [batch["doc_id"], batch["label"], pa.array(distinct(texts), pa.binary()), pa.array(distinct(pa.array(swapped, pa.string())), pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "label", "own", "swapped"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Weights per bucket and a bias, from ``labels`` (``doc_id``, ``label`` 0 or 1).

    With no usable label the weights are zero.
    """
    sample = labelled_sample(labels.select("doc_id", F.col("label").cast("int").alias("label")), "label", sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = texts.select("doc_id", "label", "text").mapInArrow(_sampled_features, "doc_id long, label int, own binary, swapped binary")
    examples = [(r.label, *(np.frombuffer(x, "<i4") for x in (r.own, r.swapped))) for r in sorted(rows.collect(), key=lambda r: r.doc_id)]
    return _fit(examples)


def _fit(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, float]:
    model, bias = Ftrl(BUCKETS, 1, rate=0.3, l1=1.0, l2=0.01), 0.0
    order = np.random.default_rng(3)
    for step in range(-(-STEPS // max(1, len(examples)))):
        for k in order.permutation(len(examples)):
            label, own, swapped = examples[k]
            score = model.weights(own).sum() + bias
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
            bias -= 0.02 / (1 + step) * error
            model.update(own, np.full((len(own), 1), error))
            if len(own) != len(swapped) or (own != swapped).any():
                gained, lost = np.setdiff1d(swapped, own), np.setdiff1d(own, swapped)
                change = model.weights(lost).sum() - model.weights(gained).sum()
                step_size = COUNTERFACTUAL * np.clip(2 * change, -1, 1)
                model.update(lost, np.full((len(lost), 1), step_size))
                model.update(gained, np.full((len(gained), 1), -step_size))
    return model.weights()[:, 0].astype(np.float32), bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every row; null texts are empty."""
    weights, bias = model
    used = np.flatnonzero(weights)
    values = weights[used]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS, np.float32)
        table[used] = values
        for batch in batches:
            sums = np.full(len(batch), bias)
            for first, kinds, at in text_features(pc.utf8_lower(pc.fill_null(batch["text"], ""))):
                kind, word = np.nonzero(table[kinds])
                text = np.searchsorted(at, word, "right") - 1
                pairs = np.unique(text * BUCKETS + kinds[kind, word])
                sums[first : first + len(at) - 1] += np.bincount(pairs // BUCKETS, table[pairs % BUCKETS], len(at) - 1)
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four folds of five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "toxic as label")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
