"""Quality rules with thresholds that adapt to each language and source.

Fixed cut-offs that suit one source reject half of another. Here every rule's
limits come from the corpus: quantile sketches of each measure are built per
language and source, merged into one per language and one for all, and a document
fails a rule when it lies far outside the middle half of its group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.workspace import WHITE_SPACE, Workspace, bind, words_of

WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: How many times the middle half's width a document may lie outside of it.
REACH = 4.0
#: Groups with fewer documents use the limits of their language, then those of all.
MIN_GROUP = 200
#: Measures of a document, each with the least distance from the middle half that
#: counts as far. It keeps groups without spread from rejecting tiny differences.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "repeated_share": ("n_repeat_words / greatest(n_words, 1)", 0.3),
    "duplicate_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.5),
    "word_length": ("word_chars / greatest(n_words, 1)", 1.5),
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has twice."""

    def windows(h: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(h) - WINDOW + 1)
        key = lambda i: F.xxhash64(*[F.get(h, i + k - 1) for k in range(WINDOW)])
        return F.array_sort(F.transform(places, lambda i: F.struct(key(i).alias("key"), i.alias("at"))))

    def covered(found: Column) -> Column:
        twin = lambda w, i, by: F.coalesce(F.get(found, i + by)["key"] == w["key"], F.lit(False))
        return F.array_sort(F.transform(F.filter(found, lambda w, i: twin(w, i, -1) | twin(w, i, 1)), lambda w: w["at"]))

    gap = lambda at: F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
    total = bind(
        bind(bind(F.transform(words, lambda w: F.xxhash64(w)), windows), covered),
        lambda at: F.aggregate(gap(at), F.lit(0), lambda a, b: a + b),
    )
    return F.when(F.size(words) > WINDOW, total).otherwise(0).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, beside its id, language and source."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select("doc_id", "lang", "source", F.struct(text.alias("text"), words_of(text).alias("words")).alias("t"))
    measures = bind(F.col("t"), lambda t: bind(
        F.transform(F.filter(F.split(t["text"], "\n"), lambda line: line.rlike(r"[^ \t-\r]")), lambda line: F.xxhash64(line)),
        lambda lines: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
            (F.length(t["text"]) - F.length(F.regexp_replace(t["text"], r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(t["words"]).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
        ),
    ))
    return read.select("doc_id", "lang", "source", measures.alias("m")).select("doc_id", "lang", "source", "m.*")


def _limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Limits of each measure from merged sketches of the groups that share ``keys``."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    )
    limits = [F.col(k).alias(f"of_{k}") for k in keys]
    for m, (_, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        far = F.greatest((high - low) * REACH, F.lit(least))
        limits.append(F.struct((low - far).alias("low"), (high + far).alias("high")).alias(f"{m}_limits"))
    return merged.filter(F.col("n") >= (MIN_GROUP if keys else 0)).select(*limits)


def adaptive_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed base rules and by limits of its group.

    A document fails the base rules with under ``MIN_WORDS`` words or when windows
    that repeat cover over half of them. Null and empty texts have no words.
    Documents without a language or source form groups of their own.

    Returns the counts, each measure, ``base_failed``, ``failed_rules`` (names of
    the measures outside the limits) and ``kept``.
    """
    space = Workspace(docs.sparkSession, "quality-rules")
    docs = docs.select("doc_id", "text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    rows = text_measures(docs).selectExpr("*", *[f"cast({how} as double) as {m}" for m, (how, _) in MEASURES.items()])
    rows = space.store(rows, "measures")
    sketches = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    sketches = space.store(sketches, "sketches")
    joined = rows
    for name, keys in (("own", ["lang", "source"]), ("language", ["lang"]), ("all", [])):
        limits = space.store(_limits(sketches, keys).select(
            *[f"of_{k}" for k in keys], F.struct(*[f"{m}_limits" for m in MEASURES]).alias(name)), f"{name}-limits")
        same = reduce(Column.__and__, [F.col(k) == F.col(f"of_{k}") for k in keys], F.lit(True))
        joined = joined.join(limits if keys else F.broadcast(limits), same, "left").drop(*[f"of_{k}" for k in keys])
    limits = F.coalesce("own", "language", "all")
    outside = [
        F.when(~F.col(m).between(limits[f"{m}_limits"]["low"], limits[f"{m}_limits"]["high"]), F.lit(m)) for m in MEASURES
    ]
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = joined.select(*rows.columns, base.alias("base_failed"), F.array_compact(F.array(*outside)).alias("failed_rules"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    judged = adaptive_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
