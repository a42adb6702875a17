"""Secret scan of whole texts, with corpus-wide ownership of every candidate.

A pattern alone can't tell a live credential from the sample key that every
tutorial repeats. So each candidate's hash is counted over the corpus by distinct
repositories and owners. Values in a few repositories of a few owners are live;
widely copied ones are examples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.workspace import Workspace, bind

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in report order: the pattern, the group that holds the secret, and its
#: least length. The last one has no prefix to go by: it takes long mixed tokens,
#: and only counts where the value is live and no other kind covers it.
KINDS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "owned": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[0-9+/_-]{0,64}[A-Za-z])[A-Za-z0-9+/_-]{24,}={0,2}", 0, 24),
}
#: Cheaper patterns that any text with a match of the kind also matches.
HINTS = {
    "assign": r"""(?i:word|passwd|secret|token|key)["']?\x20*[:=]""",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
    "owned": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24}",
}
BASE_KINDS = ("assign", "access", "hex")
#: A value that this many owners hold is a widely copied example.
EXAMPLE_OWNERS = 5
#: So is one in this many repositories, even of a single owner, who would hardly use
#: one credential in all of them.
EXAMPLE_REPOSITORIES = 20

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,hash:bigint>>"


def _spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches that are long enough, in code points."""
    pattern, group, least = KINDS[kind]

    def located(parts: Column) -> Column:
        between, matched, secret = (parts[name] for name in ("between", "matched", "secret"))
        lengths = F.transform(matched, lambda m, i: F.struct(
            F.length(F.get(between, i)).alias("gap"), F.length(m).alias("length"), F.get(secret, i).alias("secret")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

        def add(state: Column, part: Column) -> Column:
            begin = state["at"] + part["gap"]
            end = begin + part["length"]
            span = F.struct(begin.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                            end.alias("end"), F.xxhash64(part["secret"]).alias("hash"))
            kept = F.when(F.length(part["secret"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
            return F.struct(end.alias("at"), kept.alias("spans"))

        return F.aggregate(lengths, start, add)["spans"]

    parts = F.struct(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matched"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"),
    )
    return F.when(text.rlike(HINTS[kind]), bind(parts, located)).otherwise(F.array()).cast(_SPANS)


def _joined(spans: Column) -> Column:
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(text, ",")


def find_secrets(docs: DataFrame, owner: str, repository: str, space: Workspace | None = None) -> DataFrame:
    """Find secrets in every whole text and tell live ones from copied examples.

    ``owner`` and ``repository`` are columns of ``docs``; a document without an
    owner counts as its own. Null texts are empty. Rows that repeat an id are
    reported once each, and their shared spans are judged together.

    Returns a row per input row: ``doc_id``, ``base`` (spans of the fixed
    patterns), ``spans`` (those and the owned tokens outside of them) and ``live``
    (the spans whose value is in few repositories of few owners), each sorted by start.
    """
    space = space or Workspace(docs.sparkSession, "secrets")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        F.col("doc_id"), F.coalesce(F.col(owner).cast("string"), F.concat(F.lit("#"), F.col("doc_id"))).alias("owner"),
        F.col(repository).cast("string").alias("repository"), text.alias("text"),
    )
    found = found.select("doc_id", "owner", "repository", *[_spans(F.col("text"), kind).alias(kind) for kind in KINDS])
    base = F.array_sort(F.concat(*BASE_KINDS))
    free = F.filter("owned", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    found = found.select("doc_id", "owner", "repository", "owned", base.alias("base"))
    found = space.store(found.select("doc_id", "owner", "repository", "base", free.alias("free")), "spans")

    each = found.select("doc_id", "owner", "repository", F.explode(F.concat("base", "free")).alias("span"))
    holders = each.select("span.hash", "owner", "repository").distinct()
    holders = holders.groupBy("hash", "owner").agg(F.count("repository").alias("repositories"))
    holders = holders.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    holders = space.store(holders, "holders")
    judged = each.withColumn("hash", F.col("span.hash")).join(holders, "hash")
    few = (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES)
    live = judged.filter(few).groupBy("doc_id").agg(F.collect_set("span").alias("live"))
    live = space.store(live, "live")

    none = F.array().cast(_SPANS)
    rows = found.join(live, "doc_id", "left").select("doc_id", "base", "free", F.coalesce("live", none).alias("live"))
    owned = F.array_intersect("free", "live")
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", owned)).alias("spans"), F.array_sort("live").alias("live"))


def mask_secrets(docs: DataFrame, owner: str, repository: str, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every live secret in its text replaced by ``mask``.

    Widely copied examples stay, as does every document.
    """
    space = Workspace(docs.sparkSession, "secret-masks")
    found = find_secrets(docs, owner, repository, space).filter(F.size("live") > 0)
    found = space.store(found.select(F.col("doc_id").alias("_secret_of"), F.col("live").alias("_secrets")).dropDuplicates(["_secret_of"]), "found")
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        marked = F.when(span["start"] >= state["at"], F.concat(state["text"], before, F.lit(mask))).otherwise(state["text"])
        return F.struct(marked.alias("text"), F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = bind(F.aggregate("_secrets", start, cut), lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = docs.join(found, docs["doc_id"] == found["_secret_of"], "left")
    return joined.select(*[
        F.when(F.col("_secrets").isNotNull(), masked).otherwise(text).alias("text") if c == "text" else docs[c] for c in docs.columns
    ])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and places per kind. A source is an owner,
    and each of its documents stands for a repository."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"), "source", "doc_id")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"), _joined(F.col("live")).alias("live_spans"),
    )
