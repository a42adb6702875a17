"""Short fingerprints of texts whose likeness estimates the similarity of the texts.

One-permutation MinHash: every run of five words is hashed once. The upper bits of a
hash choose a bin, and each bin keeps its smallest hash. Texts of few words leave bins
empty; an empty bin takes the value of a filled one, found by a probe sequence that is
the same for every text, so two texts agree there as often as elsewhere. Only the low
four bits of each value are stored, and the estimate takes out chance agreements.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.workspace import Workspace, bind, words_of

SHINGLE_WORDS = 5
BINS = 256
#: Bits stored per bin; packed into 64-bit words.
BITS = 4

_PER_WORD = 64 // BITS
_BIN_SHIFT = 64 - (BINS - 1).bit_length()
_MARK = (1 << _BIN_SHIFT) - 1
#: Probes of an empty bin before all filled bins are ranked for it.
_PROBES = 12
#: Text that is sorted together to find each document's next one.
BLOCK_BYTES = 4 << 20
#: Blocks of very large tables hold more text instead of being more.
MOST_BLOCKS = 100_000


def _shingle_hashes(words: Column) -> Column:
    """A hash of every run of ``SHINGLE_WORDS`` words; fewer words are one run."""

    def hashes(found: Column) -> Column:
        following = lambda i: [F.get(found, i + k) for k in range(1, SHINGLE_WORDS)]
        runs = F.transform(found, lambda w, i: F.xxhash64(w, *following(i)))
        return F.slice(runs, 1, F.greatest(F.size(found) - (SHINGLE_WORDS - 1), F.least(F.size(found), F.lit(1))))

    return bind(words, hashes)


def _first_of_bins(ordered: Column) -> Column:
    """The first hash of each bin in sorted hashes, null where it is only the bin's mark."""
    bin_of = lambda h: F.shiftright(h, _BIN_SHIFT)
    first = F.filter(ordered, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(ordered, i - 1))))
    return F.transform(first, lambda h: F.when(h.bitwiseAND(F.lit(_MARK)) != _MARK, h))


def _densified(least: Column) -> Column:
    """``least`` with every empty bin filled from another, by rules without the text."""
    rule = random.Random(7)
    probes = [F.lit([rule.randrange(BINS) for _ in range(BINS)]) for _ in range(_PROBES)]

    def ranked(b: Column) -> Column:
        """The filled bin that ranks first for bin ``b``."""
        rank = lambda h: F.struct(F.xxhash64(F.shiftright(h, _BIN_SHIFT), b).alias("rank"), h.alias("h"))
        return F.array_min(F.transform(F.filter(least, lambda h: h.isNotNull()), rank))["h"]

    return F.transform(least, lambda h, b: F.coalesce(h, *[F.get(least, F.get(probe, b)) for probe in probes], ranked(b)))


def _packed(values: Column) -> Column:
    """Low bits of every bin's value, packed. The bin number is mixed in, so a value
    that fills many bins has other bits in each."""
    bits = lambda i: F.xxhash64(F.get(values, i), i).bitwiseAND(F.lit((1 << BITS) - 1))
    word = lambda k: reduce(Column.bitwiseOR, [F.shiftleft(bits(k + i), BITS * i) for i in range(_PER_WORD)])
    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(_PER_WORD)), word)


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint of the column ``text`` as ``name``.

    A fingerprint is an array of longs; it is empty for texts without words.

    Every bin gets a mark that sorts last in it, so that sorting a text's hashes gives
    all bins a first entry. Steps are columns of their own, which keeps the sort in
    generated code.
    """
    marks = [b << _BIN_SHIFT | _MARK for b in range(-BINS // 2, BINS // 2)]
    hashes, ordered, least = (f"_{name}_{step}" for step in ("hashes", "ordered", "least"))
    rows = rows.withColumn(hashes, _shingle_hashes(words_of(F.lower(text))))
    rows = rows.withColumn(ordered, F.when(F.size(hashes) > 0, F.sort_array(F.concat(hashes, F.lit(marks)))))
    rows = rows.withColumn(least, _first_of_bins(F.col(ordered)))
    filled = F.coalesce(bind(_densified(F.col(least)), _packed), F.array().cast("array<bigint>"))
    return rows.withColumn(name, filled).drop(hashes, ordered, least)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two fingerprinted texts have in common.

    Texts without words are like each other and unlike all others.
    """
    ones = F.lit(sum(1 << BITS * i for i in range(_PER_WORD - 1)) | (1 << BITS * (_PER_WORD - 1)))

    def unequal(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        any_bit = reduce(Column.bitwiseOR, [F.shiftrightunsigned(bits, i) for i in range(BITS)])
        return F.bit_count(any_bit.bitwiseAND(ones))

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, d: total + d)
    chance = 2.0**-BITS
    estimate = F.greatest(F.lit(0.0), 1 - differing / (BINS * (1 - chance)))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), estimate).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(prints: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(prints, lambda w: F.lpad(F.hex(w), 16, "0")), "")


def _block(at: Column, edges: list[int]) -> Column:
    """How many of the sorted ``edges`` lie below ``at``, searched in two steps."""
    if not edges:
        return F.lit(0)
    width = math.isqrt(len(edges)) + 1
    groups = [edges[k : k + width] for k in range(0, len(edges), width)]
    below = lambda values: F.size(F.filter(values, lambda edge: edge < at))
    group = F.greatest(below(F.array(*[F.lit(g[0]) for g in groups])) - 1, F.lit(0))
    return group * width + bind(F.get(F.array(*[F.lit(g) for g in groups]), group), below)


def with_next(docs: DataFrame, columns: list[str], derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``docs`` with ``columns`` of the next document as ``next_<column>``.

    ``derive`` may add columns to each document first.

    The next document is the one with the next higher ``doc_id``, after the last one the
    first. Null ids come first, and repeated ids follow in the order of their ``text``.

    Documents are cut into blocks of neighbouring ids, so no task sorts them all. The
    first row of each block is also put behind the block before it.
    """
    docs = docs.withColumn("_at", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = min(1 + size // BLOCK_BYTES, MOST_BLOCKS)
    shares = [k / blocks for k in range(1, blocks)]
    edges = docs.agg(F.percentile_approx("_at", shares, 10_000 + 10 * blocks)).first()[0] if shares else []
    docs = docs.withColumn("_block", _block(F.col("_at"), sorted(set(edges or []))))

    starts = Workspace(docs.sparkSession, "neighbours").store(docs.groupBy("_block").agg(F.min("_at").alias("_at")), "starts")
    last = starts.agg(F.max("_block")).first()[0]
    starts = docs.join(starts, ["_block", "_at"]).withColumn("_copy", F.row_number().over(Window.partitionBy("_block").orderBy("text")))
    behind = F.when(F.col("_block") > 0, F.col("_block") - 1).otherwise(F.lit(last))
    starts = starts.filter("_copy = 1").drop("_copy").withColumn("_block", behind).withColumn("_behind", F.lit(True))
    order = Window.partitionBy("_block").orderBy("_behind", "_at", "text")
    rows = derive(docs.withColumn("_behind", F.lit(False)).unionByName(starts))
    rows = rows.withColumns({f"next_{name}": F.lead(name).over(order) for name in columns})
    return rows.filter(~F.col("_behind")).drop("_at", "_block", "_behind")


def fingerprinted_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edits, and how alike those are.

    The edit of a text replaces its later half by as much of the beginning of the next
    document's text, or all of it. Null texts are empty; every row is returned, repeated
    ones and null ids too.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness ``near_edited`` and ``near_next``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    rows = with_next(docs, ["text", "print"], lambda rows: with_fingerprint(rows, "text", "print"))
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", "print", "next_print", edited.alias("edited"))
    rows = with_fingerprint(rows, "edited", "edited_print")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprinted_edits(spark.read.parquet(f"{folder}/documents.parquet"))
