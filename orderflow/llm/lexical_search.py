"""Ranked search for texts that share rare words with a query, exact to the integer.

Every document is a vector with the impact of each query term in it, and a query is a
vector of term weights. A score is their product, so it can't exceed the product of
their lengths. Documents are taken in buckets of falling length: a bucket whose longest
vector can't reach a query's tenth best score is skipped. In other buckets the query's
heaviest terms are scored first, and only documents that could still reach that score are
scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.text_arrays import PUNCTUATION, Words, lower_ascii, pieces
from orderflow.llm.workspace import Workspace

TOP = 10
#: Text of the queries that are searched for together and sent to every task.
QUERY_BYTES = 8 << 20

_BUCKET = 1024
_FOCUS = 8
_SLACK = 1 + 1e-9
_NO_ID = np.iinfo(np.int64).max


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all terms of a run of texts: the first text, hashes, each text's start.

    Terms are runs of ASCII letters and digits, and all other characters beyond ASCII.
    """
    for first, data, offsets in pieces(column):
        words = Words(lower_ascii(data), offsets, PUNCTUATION)
        yield first, words.hashes(), words.at


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, at in _terms(batch["text"]):
            items = batch["item_id"].slice(first, len(at) - 1).take(pa.array(np.repeat(np.arange(len(at) - 1), np.diff(at))))
            yield pa.RecordBatch.from_arrays([items, pa.array(hashes.view(np.int64))], names=["item_id", "term"])


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and ``places`` in the sorted hashes
    ``terms`` with their ``counts``."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, at in _terms(batch["text"]):
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = np.flatnonzero(terms[place] == hashes)
                text = np.searchsorted(at, known, "right") - 1
                found, counts = np.unique(text * len(terms) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(len(at)) * len(terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (found % len(terms), counts)]
                ids = batch["doc_id"].slice(first, len(at) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(at)), *lists], names=["doc_id", "n", "places", "counts"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(vectors, "doc_id long, n long, places array<int>, counts array<int>")


class _Best:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A score that a document needs to get in; it may win a tie by its id."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


class _Buckets:
    """Document vectors in order of falling length, cut into buckets."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, places: np.ndarray, impacts: np.ndarray, width: int):
        squares = np.concatenate([[0.0], np.cumsum(impacts.astype(np.float64) ** 2)])
        lengths = np.sqrt(squares[starts[1:]] - squares[starts[:-1]])
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.starts, self.places, self.impacts, self.width = ids, starts, places, impacts, width
        self.parts = [order[k : k + _BUCKET] for k in range(0, len(order), _BUCKET)]
        self.lengths = lengths

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of some documents, and which of these each belongs to."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        owner = np.repeat(np.arange(len(docs)), sizes)
        return np.arange(sizes.sum()) + (self.starts[docs] - np.cumsum(sizes) + sizes)[owner], owner

    def search(self, queries: list[tuple[np.ndarray, np.ndarray, float]], best: list[_Best]) -> None:
        for docs in self.parts:
            lengths = self.lengths[docs]
            active = [q for q, (_, _, size) in enumerate(queries) if size * lengths[0] * _SLACK >= best[q].least()]
            if not active:
                break
            at, owner = self._entries(docs)
            order = np.argsort(self.places[at], kind="stable")
            owner, impacts = owner[order], self.impacts[at[order]]
            ends = np.searchsorted(self.places[at[order]], np.arange(self.width + 1))
            for q in active:
                places, weights, size = queries[q]
                done, used = np.zeros(len(docs)), np.zeros(len(docs))
                for place, weight in zip(places[:_FOCUS], weights[:_FOCUS]):
                    held = slice(ends[place], ends[place + 1])
                    done[owner[held]] += weight * impacts[held]
                    used[owner[held]] += impacts[held].astype(np.float64) ** 2
                rest = math.sqrt(float((weights[_FOCUS:].astype(np.float64) ** 2).sum()))
                most = done + rest * np.sqrt(np.maximum(lengths**2 * _SLACK - used, 0))
                self._score(docs[most * _SLACK >= best[q].least()], places, weights, best[q])

    def _score(self, docs: np.ndarray, places: np.ndarray, weights: np.ndarray, best: _Best) -> None:
        at, owner = self._entries(docs)
        table = np.zeros(self.width, np.int64)
        table[places] = weights
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, owner, table[self.places[at]] * self.impacts[at])
        best.add(scores, self.ids[docs])


def _ranked(vectors: DataFrame, queries: list[tuple[int | None, np.ndarray]], width: int, top: int) -> DataFrame:
    """The best documents of each query in every task's share of ``vectors``."""
    total, count = vectors.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    held = np.zeros(width, np.int64)
    for place, documents in vectors.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        held[place] = documents
    weights = np.array([math.floor(1000 * math.log((2 * (count or 0) + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    vectors_of = []
    for _, places in queries:
        places = places[np.argsort(-weights[places], kind="stable")]
        vectors_of.append((places, weights[places], math.sqrt(float((weights[places].astype(np.float64) ** 2).sum()))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries]
        for batch in batches:
            starts = batch["places"].offsets.to_numpy()
            counts = batch["counts"].flatten().to_numpy().astype(np.int64)
            length = np.repeat(10 + 90 * batch["n"].to_numpy() * count // max(1, total), np.diff(starts))
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length)
            ids = batch["doc_id"].fill_null(int(_NO_ID)).to_numpy()
            _Buckets(ids, starts - starts[0], batch["places"].flatten().to_numpy(), impacts, width).search(vectors_of, best)
        ids = np.concatenate([np.zeros(0, np.int64), *[b.ids for b in best]])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best])),
            pa.array(ids, mask=ids == _NO_ID),
            pa.array(np.concatenate([np.zeros(0, np.int64), *[b.scores for b in best]])),
        ], names=["query", "doc_id", "score"])

    return vectors.filter(F.size("places") > 0).mapInArrow(search, "query int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item, by how many rare terms they share with it.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Rows
    with one ``item_id`` are one item with the terms of all, null ids too. Null texts have
    no terms. Repeated documents rank as often as they occur; among equal scores the
    lowest ``doc_id`` comes first, null last. Items without a match have no row.

    Items are searched for in blocks of about ``QUERY_BYTES``, each against all documents.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "search")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    terms = items.mapInArrow(_query_terms, "item_id long, term long").distinct()
    terms = space.store(terms.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "terms")

    found = []
    for block in range(blocks):
        by_item: dict[int | None, list[int]] = {}
        for item, term in terms.filter(F.col("block") == block).select("item_id", "term").collect():
            by_item.setdefault(item, []).append(term)
        known = np.unique(np.array([t for held in by_item.values() for t in held], np.int64).view(np.uint64))
        if len(known) == 0:
            continue
        queries = [(item, np.searchsorted(known, np.array(held, np.int64).view(np.uint64))) for item, held in by_item.items()]
        vectors = space.store(term_vectors(docs, known), f"vectors-{block}")
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(queries)], "query int, item_id long")
        found.append(_ranked(vectors, queries, len(known), top).join(names, "query").select("item_id", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search(*[spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "benchmark")])
