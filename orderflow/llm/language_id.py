"""Language identification with sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character pairs and triples. Document
frequencies cover every labelled document; the weights are fitted on a bounded
sample of them with follow-the-regularised-leader and an elastic-net penalty. The
scores are then calibrated with one temperature on a part that was left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.ftrl import Ftrl, labelled_sample
from orderflow.llm.workspace import Workspace, fold_of

BUCKETS = 1 << 16
#: Labelled documents that the weights are fitted on.
SAMPLE_ROWS = 4000
PASSES = 3
#: TF-IDF values are shares of a text; this brings them near 1.
SCALE = 50.0
UNKNOWN = "und"
PIECE_CHARS = 1 << 20


def gram_buckets(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of all character pairs and triples, in runs of whole texts: the
    first text, a row of buckets per gram size, and where each text starts."""
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (chars < PIECE_CHARS or last == first):
            chars += len(texts[last])
            last += 1
        run = [text.lower() for text in texts[first:last]]
        codes = np.frombuffer("\0\0".join([*run, "\0\0"]).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(text) + 2 for text in run])])
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        n = starts[-1]
        yield first, np.stack([(g[:n] ^ (g[:n] >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16) for g in (pairs, triples)]), starts
        first = last


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sampled documents' gram counts, then the document frequencies of all."""
    frequency, documents = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        sampled, langs = batch["sampled"].to_pylist(), batch["lang"].to_pylist()
        texts = [text or "" for text in batch["text"].to_pylist()]
        kept = []
        for first, buckets, starts in gram_buckets(texts):
            for k in range(len(starts) - 1):
                own = buckets[:, starts[k] : starts[k + 1] - 2].ravel()
                seen = np.zeros(BUCKETS, bool)
                seen[own] = True
                frequency += seen
                if sampled[first + k] and len(own):
                    at, count = np.unique(own, return_counts=True)
                    kept.append((langs[first + k], at.astype("<u2").tobytes(), count.astype("<u4").tobytes()))
        documents += len(texts)
        if kept:
            arrays = [pa.array(v, t) for v, t in zip(zip(*kept), (pa.string(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.nulls(len(kept), pa.list_(pa.int64()))], names=["lang", "at", "count", "frequency"])
    row = [pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([[documents, *frequency]])]
    yield pa.RecordBatch.from_arrays(row, names=["lang", "at", "count", "frequency"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class LanguageModel:
    """Languages, and the weight of every bucket for each, IDF and temperature in."""

    def __init__(self, langs: list[str], weights: np.ndarray):
        self.langs, self.weights = langs, weights.astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        known = [text if text and any(map(str.isalpha, text)) else "" for text in texts]
        logits = np.zeros((len(texts), len(self.langs)))
        for first, buckets, starts in gram_buckets(known):
            for row in buckets:
                sums = np.add.reduceat(self.weights[row], starts[:-1])
                sums -= self.weights[row[starts[1:] - 2]] + self.weights[row[starts[1:] - 1]]  # the gap to the next text
                logits[first : first + len(starts) - 1] += sums
            logits[first : first + len(starts) - 1] /= 2 * np.maximum(np.diff(starts) - 2, 1)[:, None]
        shares = _softmax(logits)
        best = shares.argmax(1)
        langs = [self.langs[b] if text else UNKNOWN for b, text in zip(best, known)]
        return langs, np.where([bool(text) for text in known], shares.max(1), 0.0)


def fit_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; null languages teach nothing."""
    space = Workspace(docs.sparkSession, "languages")
    docs = docs.filter("lang is not null")
    chosen = labelled_sample(docs.select("doc_id", "lang"), "lang", sample_rows).select("doc_id").distinct()
    chosen = F.broadcast(chosen.withColumn("sampled", F.lit(True)))
    marked = docs.join(chosen, "doc_id", "left").select(F.coalesce("sampled", F.lit(False)).alias("sampled"), "lang", "text")
    found = space.store(marked.mapInArrow(_statistics, "lang string, at binary, count binary, frequency array<long>"), "statistics")
    totals = found.select(F.posexplode("frequency")).groupBy("pos").agg(F.sum("col")).collect()
    frequency = np.zeros(BUCKETS + 1)
    for at, n in totals:
        frequency[at] = n
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 0.1
    rows = found.filter("at is not null").select("lang", "at", "count").collect()
    rows.sort(key=lambda r: (r[0], bytes(r[1]), bytes(r[2])))
    space.drop("statistics")

    langs = sorted({r.lang for r in rows}) or [UNKNOWN]
    examples = []
    for lang, at, count in rows:
        at, count = np.frombuffer(at, "<u2").astype(np.int64), np.frombuffer(count, "<u4")
        examples.append((langs.index(lang), at, count / count.sum() * idf[at] * SCALE))
    order = np.random.default_rng(5).permutation(len(examples))
    model = Ftrl(BUCKETS, len(langs), rate=0.3, l1=0.05, l2=0.01)
    left_out = order[: len(order) // 5]
    for _ in range(PASSES):
        for k in order[len(left_out) :]:
            lang, at, value = examples[k]
            error = _softmax(value @ model.weights(at))
            error[lang] -= 1
            model.update(at, value[:, None] * error)
    weights = model.weights()
    logits = np.array([examples[k][2] @ weights[examples[k][1]] for k in left_out]).reshape(-1, len(langs))
    truth = np.array([examples[k][0] for k in left_out], int)

    def loss(heat: float) -> float:
        return -np.log(_softmax(logits / heat)[np.arange(len(truth)), truth] + 1e-12).sum()

    heat = min(np.geomspace(0.1, 10, 41), key=loss)
    return LanguageModel(langs, weights * idf[:, None] * SCALE / heat)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row. Null texts and texts
    without a letter are ``und`` with score 0."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = model.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = fit_language_model(docs.filter(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
