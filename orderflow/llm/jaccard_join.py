"""Set-similarity join of documents on word shingles with signature trees.

Equal shingle sets are joined first and count as one node. Min-hash bands then
route nodes that may be similar into the same candidate group, and each group is
joined exactly. There, documents are the leaves of a tree whose nodes hold the
OR-combined token bitmaps and the size range of what lies below. Two subtrees are
compared only while their largest possible overlap can still reach the threshold
and they aren't linked already.

The band count keeps the chance that routing misses a pair at the threshold under
one in a billion. Everything after routing is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.components import components
from orderflow.llm.text_arrays import Words, lower_ascii, mixed, pieces
from orderflow.llm.workspace import Workspace

BAND_ROWS = 4
MISS_RATE = 1e-9
#: Shingles of one block; a task joins one block or two.
BLOCK_SHINGLES = 2_000_000
LEAF = 32
#: Bits of a token bitmap when a group has more distinct tokens than this.
BITMAP_BITS = 1 << 14
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of each text, in runs of texts: the first
    row, the hashes, and where each text's set starts."""
    for first, data, offsets in pieces(column):
        found = Words(lower_ascii(data), offsets)
        hashes, word_at = found.hashes(), found.at
        count = np.diff(word_at)
        n = max(0, len(hashes) - words + 1)
        grams = hashes[:n].copy()
        for j in range(1, words):
            grams = grams * _MULTIPLIER + hashes[j : j + n]
        grams = mixed(grams)
        sets = []
        for a, k in zip(word_at[:-1].tolist(), count.tolist()):
            if k >= words:
                sets.append(np.unique(grams[a : a + k - words + 1]))
            elif k:
                whole = np.uint64(k)
                for h in hashes[a : a + k]:
                    whole = np.add(np.multiply(whole, _MULTIPLIER), h)
                sets.append(mixed(np.array([whole], np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
        yield first, np.concatenate(sets), starts


def band_count(percent: int) -> int:
    agree = (percent / 100) ** BAND_ROWS
    return max(1, math.ceil(math.log(MISS_RATE) / math.log(1 - agree))) if agree < 1 else 1


def _sketches(words: int, percent: int):
    bands = band_count(percent)
    random = np.random.default_rng(7)
    seeds = random.integers(0, 1 << 32, (bands * BAND_ROWS, 2), np.uint64).astype(np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        for batch in batches:
            for first, tokens, starts in shingle_sets(batch["text"], words):
                size = np.diff(starts)
                full = np.flatnonzero(size)
                keys = np.zeros((len(full), bands), np.uint64)
                sums = np.zeros((2, len(size)), np.uint64)
                if len(full):
                    at = starts[:-1][full]
                    sums[0, full] = np.add.reduceat(mixed(tokens), at)
                    sums[1, full] = np.add.reduceat(mixed(tokens ^ _MULTIPLIER), at)
                    short = (tokens >> np.uint64(32)).astype(np.uint32)
                    for band in range(bands):
                        key = np.full(len(full), band, np.uint64)
                        for flip, odd in seeds[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
                            low = np.minimum.reduceat((short ^ flip) * (odd | np.uint32(1)), at)
                            key = mixed(key * _MULTIPLIER + low)
                        keys[:, band] = key
                ends = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first : first + len(size)],
                        pa.array(size.astype(np.int64)),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return sketch


class SignatureTree:
    """Documents of one candidate group, ordered by size, under nodes that hold
    OR-combined token bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.order, self.sets = order, [sets[i] for i in order]
        self.size = np.array([len(s) for s in self.sets], np.int64)
        vocabulary = np.unique(np.concatenate(self.sets))
        self.exact = len(vocabulary) <= BITMAP_BITS
        bits = -(-min(len(vocabulary), BITMAP_BITS) // 64) * 64
        self.bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, tokens in zip(self.bitmaps, self.sets):
            flags = np.zeros(bits, np.uint8)
            flags[np.searchsorted(vocabulary, tokens) % bits] = 1
            row[:] = np.packbits(flags, bitorder="little").view(np.uint64)
        # Tokens of a document that share a bit with another of its tokens.
        self.hidden = self.size - np.bitwise_count(self.bitmaps).sum(1, dtype=np.int64)
        self.label = np.arange(len(sets))

    def node(self, low: int, high: int) -> tuple:
        children = []
        if high - low > LEAF:
            middle = (low + high) // 2
            children = [self.node(low, middle), self.node(middle, high)]
            bitmap = children[0][2] | children[1][2]
        else:
            bitmap = np.bitwise_or.reduce(self.bitmaps[low:high])
        return low, high, bitmap, int(self.hidden[low:high].max()), children

    def _may_link(self, left: tuple, right: tuple) -> bool:
        labels = self.label[left[0] : left[1]], self.label[right[0] : right[1]]
        if all((part == labels[0][0]).all() for part in labels):
            return False
        least = self.size[left[0]], self.size[right[0]]
        most = self.size[left[1] - 1], self.size[right[1] - 1]
        if 100 * most[0] < self.percent * least[1] or 100 * most[1] < self.percent * least[0]:
            return False
        shared = int(np.bitwise_count(left[2] & right[2]).sum())
        overlap = min(*most, shared + min(left[3], right[3]))
        return (100 + self.percent) * overlap >= self.percent * (least[0] + least[1])

    def _link_leaves(self, left: tuple, right: tuple) -> None:
        a, b = slice(*left[:2]), slice(*right[:2])
        shared = np.bitwise_count(self.bitmaps[a, None] & self.bitmaps[None, b]).sum(2, dtype=np.int64)
        if not self.exact:
            shared += np.minimum(self.hidden[a, None], self.hidden[None, b])
        total = self.size[a, None] + self.size[None, b]
        for i, j in np.argwhere((100 + self.percent) * shared >= self.percent * total):
            i, j = i + left[0], j + right[0]
            if self.label[i] == self.label[j]:
                continue
            if not self.exact:
                found = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if (100 + self.percent) * found < self.percent * (self.size[i] + self.size[j]):
                    continue
            self.label[self.label == self.label[j]] = self.label[i]

    def groups(self) -> np.ndarray:
        """The label of each document; linked documents share one."""
        root = self.node(0, len(self.sets))
        todo = [(root, root)]
        while todo:
            left, right = todo.pop()
            if not self._may_link(left, right):
                continue
            if not left[4] and not right[4]:
                self._link_leaves(left, right)
            elif left is right:
                todo += [(left[4][0], left[4][1]), (left[4][0],) * 2, (left[4][1],) * 2]
            elif left[4] and (not right[4] or left[1] - left[0] >= right[1] - right[0]):
                todo += [(child, right) for child in left[4]]
            else:
                todo += [(left, child) for child in right[4]]
        found = np.empty(len(self.sets), np.int64)
        found[self.order] = self.label
        return found


def _tree_join(words: int, percent: int):
    """Join each run of rows with equal ``part``; keeps one part at a time."""

    def labels(part: int, ids: list, sets: list) -> pa.RecordBatch:
        ids = np.array(ids, np.int64)
        _, at = np.unique(SignatureTree(sets, percent).groups(), return_inverse=True)
        low = np.full(at.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(low, at, ids)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low[at])], names=["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        part, ids, sets = None, [], []
        for batch in batches:
            parts, doc_ids = batch["part"].to_pylist(), batch["doc_id"].to_pylist()
            for first, tokens, starts in shingle_sets(batch["text"], words):
                for k in range(len(starts) - 1):
                    if parts[first + k] != part:
                        if ids:
                            yield labels(part, ids, sets)
                        part, ids, sets = parts[first + k], [], []
                    ids.append(doc_ids[first + k])
                    sets.append(tokens[starts[k] : starts[k + 1]].copy())
        if ids:
            yield labels(part, ids, sets)

    return join


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links of Jaccard similarity ``percent`` / 100 connect.

    A document's set holds its distinct shingles of ``words`` words, with A-Z in
    lower case; a shorter text is one shingle. Empty and null texts link with
    nothing. Rows with a null id form no links either.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach, one row for each input row.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = space.store(docs.mapInArrow(_sketches(words, percent), _SKETCH), "sketches")
    filled = sketch.filter("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    sets = space.store(sets, "sets")

    nodes = filled.join(sets.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    hubs = nodes.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).filter("b < top")
    hubs = space.store(hubs.select("band", "b"), "hubs")
    edges = nodes.join(hubs, "band").select(F.col("doc_id").alias("a"), "b")
    candidates = space.store(components(edges, space, "candidates"), "groups")

    links = _verified(docs, sketch, candidates, space, words, percent)
    heads = sets.join(links, sets.doc_id == links.node, "left")
    heads = heads.select("set_a", "set_b", F.coalesce("component", "doc_id").alias("head"), "copies", "doc_id")
    moved = space.store(heads.filter("copies > 1 or head != doc_id").select("set_a", "set_b", "head"), "heads")
    rows = sketch.select("doc_id", "n_shingles", "set_a", "set_b").join(moved, ["set_a", "set_b"], "left")
    head = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("head"))
    space.drop("hubs", "groups", "sets", "links")
    return rows.select("doc_id", "n_shingles", F.coalesce(head, "doc_id").alias("component_id"))


def _verified(docs, sketch, candidates, space, words, percent) -> DataFrame:
    """Exact components inside the candidate groups.

    A group beyond one block is cut into blocks. All of them are joined with the
    first, which connects a group of true copies. Only groups that this leaves
    apart have every pair of their blocks joined.
    """
    members = candidates.withColumnRenamed("node", "doc_id").join(sketch.select("doc_id", "n_shingles"), "doc_id")
    sized = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    sized = space.store(sized, "sizes")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    members = members.join(sized, "component").select("doc_id", "component", "blocks", block.alias("block"))
    members = space.store(members.distinct(), "members")

    def joined(parts: DataFrame) -> DataFrame:
        texts = docs.join(parts.select("doc_id", F.xxhash64("component", "x", "y").alias("part")), "doc_id")
        texts = texts.repartition("part").sortWithinPartitions("part")
        return texts.select("doc_id", "part", "text").mapInArrow(_tree_join(words, percent), "a long, b long")

    others = F.when(F.col("block") > 0, F.array("block")).otherwise(
        F.sequence(F.least(F.lit(1), F.col("blocks") - 1), F.col("blocks") - 1)
    )
    first = members.select("*", F.lit(0).alias("x"), F.explode(others).alias("y"))
    found = space.store(joined(first), "links")
    cut = members.filter("blocks > 1")
    if cut.isEmpty():
        return found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    merged = space.store(components(found, space, "merged"), "merged-groups")
    state = cut.join(merged.withColumnRenamed("component", "head"), F.col("doc_id") == F.col("node"), "left")
    state = state.select("component", "block", F.coalesce("head", "doc_id").alias("head"))
    apart = state.groupBy("component").agg(F.min("head").alias("x"), F.max("head").alias("y")).filter("x < y")
    apart = space.store(apart.select("component"), "apart")
    if not apart.isEmpty():
        last = F.col("blocks") - 1
        ends = F.explode(F.sequence(F.lit(0), last))
        pairs = cut.join(apart, "component").select("*", ends.alias("other"))
        pairs = pairs.select("*", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
        more = space.store(joined(pairs.filter("x > 0 and x < y")), "more-links")
        merged = space.store(components(found.union(more), space, "all"), "all-groups")
    return merged


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group. Rows that
    repeat an id stay or go together."""
    groups = near_duplicates(docs, words, percent).filter("doc_id != component_id").select("doc_id").distinct()
    dropped = Workspace(docs.sparkSession, "duplicates").store(groups, "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 0.9."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)


#: Shingles and groups by brute force, for a table small enough to pair all rows.
NEAR_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE words AS (
  SELECT doc_id, list_filter(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \\t-\\r]+'),
    lambda w: w <> '') AS w
  FROM documents),
sets AS (
  SELECT doc_id, CASE WHEN len(w) = 0 THEN [] WHEN len(w) < 3 THEN [array_to_string(w, ' ')]
    ELSE list_distinct(list_transform(range(1, len(w) - 1), lambda i: array_to_string(w[i:i + 2], ' '))) END AS s
  FROM words),
links AS (
  SELECT a.doc_id AS a, b.doc_id AS b FROM sets a JOIN sets b
  ON len(a.s) > 0 AND len(b.s) > 0 AND 100 * len(a.s) >= 90 * len(b.s) AND 100 * len(b.s) >= 90 * len(a.s)
  AND 190 * len(list_intersect(a.s, b.s)) >= 90 * (len(a.s) + len(b.s))),
reach AS (SELECT doc_id AS a, doc_id AS b FROM sets UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT s.doc_id, len(s.s) AS n_shingles, min(r.b) AS component_id
FROM sets s JOIN reach r ON r.a = s.doc_id GROUP BY ALL
"""
