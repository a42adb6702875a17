"""Find documents that hold benchmark items, also with other numbers and names.

Every text is read in several ways. The plain reading keeps all words and finds
exact copies. A leaked question often returns with its values changed, so the other
readings turn numbers, units and names into typed placeholders. One of them takes
capitalised words as names only within a sentence. The other takes them everywhere
and joins adjacent ones, so "New York" can stand for "Boston".

Windows of a reading are joined by hash, and each hit is aligned with the whole
item. Around the hit, every slot value of the item must stand for one value of the
document, as in "Ann has 3 apples. Ann eats ..." and "Bo has 5 apples. Bo eats ...".

Items are indexed at every word. The plain reading of a document is looked up only
at every ``STRIDE``-th, as a shared run of ``WINDOW + STRIDE - 1`` words always holds
a whole such window. Shorter items are looked up at every word. So are the readings
with slots, where windows of few literal words aren't indexed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.workspace import Workspace, bind

WINDOW = 8
STRIDE = 4
#: Words that must agree in an alignment; all of them, where an item has fewer.
SHARED_WORDS = 13
#: A window needs this many words that aren't placeholders, or nothing but words.
LITERAL_WORDS = 5

NUMBER, UNIT, NAME = "\u0001", "\u0002", "\u0003"
#: Between the words of one name. The second follows a word that opens a sentence,
#: which may not belong to the name ("Yesterday Ann").
JOINT, OPENING = "\u0004", "\u0005"
_END = "\u0006"
#: The patterns below start with the character they seek and look behind it only then,
#: which spares a look back at every character of a text.
_UNITS = "kg|g|mg|km|cm|mm|m|ml|l|mph|kmh|h|min|s|hours?|minutes?|seconds?|days?|metres?|meters?|miles?|dollars?|euros?|cents?"
_MARKS = (
    (rf"([0-9][0-9.,:/]*)[ ]?((?:{_UNITS})\b|[%€$£°])", f" {NUMBER}$1 {UNIT}$2 "),
    (rf"([0-9](?<![{NUMBER}0-9.,:/][0-9])[0-9.,:/]*)", f" {NUMBER}$1 "),
)
#: A capitalised word right after another word, so not at the start of a sentence.
_NAME = r"(\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})[\p{L}'-]*)"
#: Any capitalised words; adjacent ones become one name.
_NAMES = (
    (r"(\p{Lu}(?<![\p{L}\p{N}]\p{Lu})\p{L}*)", f"{NAME}$1{_END}"),
    (rf"{NAME}(?<![\p{{L}}\p{{N}},;{_END}][ '’-]{NAME})(\p{{L}}+){_END} +{NAME}", f"{NAME}$1{OPENING}"),
    (rf"{_END}[ '’-]+{NAME}", JOINT),
)


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without placeholders."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}%€$£°]+"), "")


def template_words(text: Column) -> Column:
    """The words of a text; values of slots start with their placeholder."""
    return _slotted(F.regexp_replace(text, _NAME, f"{NAME}$1"))


def name_words(text: Column) -> Column:
    """Like ``template_words``, with names at sentence starts and of several words."""
    return _slotted(_replaced(text, _NAMES))


#: Ways to read a text. The first has no slots.
READINGS = (plain_words, template_words, name_words)


def _replaced(text: Column, marks: tuple) -> Column:
    for pattern, mark in marks:
        text = F.regexp_replace(text, pattern, mark)
    return text


def _slotted(named: Column) -> Column:
    marked = bind(named, lambda t: F.when(t.rlike("[0-9]"), _replaced(t, _MARKS)).otherwise(t))
    return F.array_remove(F.split(marked, rf"[^\p{{L}}\p{{N}}{NUMBER}{UNIT}{NAME}{JOINT}{OPENING}%€$£°]+"), "")


def _readings(text: Column) -> Column:
    """The number of each reading as ``reading``, with its words as ``words``."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.posexplode(F.array(*[read(text) for read in READINGS])).alias("reading", "words")


def _is_slot(word: Column) -> Column:
    return word < JOINT


def _template(word: Column) -> Column:
    return F.when(_is_slot(word), F.substring(word, 1, 1)).otherwise(F.lower(word))


def _hashes(words: Column, slots: bool = True) -> Column:
    """A hash of each word, or of its placeholder. Words without ``slots`` are hashed
    as they are, with the same result, as they have no placeholders or capitals."""
    return F.transform(words, lambda w: F.xxhash64(_template(w) if slots else w))


def _windows(hashes: Column, reading: Column, span: int, stride: int) -> Column:
    """The hashes of every ``stride``-th window of ``span`` words."""

    def windows(h: Column) -> Column:
        places = F.when(F.size(h) >= span, F.sequence(F.lit(0), F.size(h) - span, F.lit(stride)))
        window = lambda i: F.xxhash64(reading, *[F.get(h, i + k) for k in range(span)])
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), window)

    return bind(hashes, windows)


def _places(hashes: Column, reading: Column, strides: dict[int, int]) -> Column:
    """The windows of a document to look up, for each length at its stride."""
    windows = lambda h, span, stride: F.struct(F.lit(stride).alias("stride"), _windows(h, reading, span, stride).alias("hashes"))
    return bind(hashes, lambda h: F.array(*[windows(h, *window) for window in strides.items()]))


def _lookups(items: DataFrame) -> list[dict[int, int]]:
    """For each reading, the window lengths to look up in documents, with their strides."""
    strides = [{WINDOW: 1 if reading else STRIDE} for reading in range(len(READINGS))]
    short = items.filter(F.size("words") < WINDOW + STRIDE - 1)
    for reading, span in short.select("reading", F.least(F.size("words"), F.lit(WINDOW))).distinct().collect():
        strides[reading][span] = 1
    return strides


def _aligned(words: Column, item: Column, shift: Column) -> Column:
    """Each item word with the document's at ``shift``, and whether they agree."""
    pairs = F.transform(item, lambda w, i: F.struct(w.alias("item"), F.when(shift + i >= 0, F.get(words, shift + i)).alias("doc")))
    agree = lambda p: F.coalesce(_template(p["item"]) == _template(p["doc"]), F.lit(False))
    return F.transform(pairs, lambda p: F.struct(p["item"], p["doc"], agree(p).alias("agrees")))


def _runs(pairs: Column, hits: Column) -> Column:
    """Start and length of each unbroken run of agreeing words that holds a hit."""
    broken = F.filter(F.transform(pairs, lambda p, i: F.when(~p["agrees"], i)), lambda i: i.isNotNull())
    run = lambda ends: F.transform(ends, lambda end, k: F.struct(
        (F.coalesce(F.get(ends, k - 1), F.lit(-1)) + 1).alias("start"), end.alias("end")))
    runs = bind(F.concat(broken, F.array(F.size(pairs))), run)
    return F.filter(runs, lambda r: F.exists(hits, lambda h: (h >= r["start"]) & (h < r["end"])))


def _same(a: Column, b: Column) -> Column:
    """Whether two slot values can be the same, with or without an opening word."""
    forms = lambda v: F.array(F.translate(v, OPENING, JOINT), F.concat(F.substring(v, 1, 1), F.substring_index(F.substring(v, 2, 1 << 30), OPENING, -1)))
    return (a == b) | F.arrays_overlap(forms(a), forms(b))


def _clash(p: Column, q: Column) -> Column:
    """Whether one slot value of the item meets two values of the document."""
    return _same(p["item"], q["item"]) & ~_same(p["doc"], q["doc"])


def _shared(pairs: Column, run: Column) -> Column:
    """Words that agree with a run, or 0 where the slots of the run clash.

    Words outside the run count too, unless they clash with it.
    """
    slots = F.array_distinct(F.filter(F.slice(pairs, run["start"] + 1, run["end"] - run["start"]), lambda p: _is_slot(p["item"])))

    def counted(slots: Column) -> Column:
        clashes = lambda p: F.exists(slots, lambda q: _clash(p, q))
        agreeing = F.filter(pairs, lambda p: p["agrees"] & ~(_is_slot(p["item"]) & clashes(p)))
        return F.when(F.exists(slots, clashes), 0).otherwise(F.size(agreeing))

    return bind(slots, counted)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    An item shorter than ``SHARED_WORDS`` must be there as a whole, so one of very
    few words also matches ordinary phrases. Null and empty texts match nothing.
    Repeated rows count once.

    Returns ``doc_id``, ``item_id``, ``shared_words`` and ``item_words``, one row
    per pair, from the reading that shares most words.
    """
    space = Workspace(docs.sparkSession, "leaks")
    docs = docs.select(F.col("doc_id"), F.col("text"))
    items = items.select("item_id", "text").distinct().select("item_id", _readings(F.col("text"))).filter(F.size("words") > 0)
    items = space.store(items, "items")
    span = F.least(F.size("words"), F.lit(WINDOW))
    index = items.select("item_id", "reading", "words", span.alias("span"), _hashes(F.col("words")).alias("hashes"))
    windows = [F.when(F.col("span") == n, _windows(F.col("hashes"), F.col("reading"), n, 1)) for n in range(1, WINDOW + 1)]
    index = index.select("*", F.posexplode(F.coalesce(*windows)).alias("item_at", "hash"))
    literal = F.size(F.filter(F.slice("words", F.col("item_at") + 1, F.col("span")), lambda w: ~_is_slot(w)))
    index = index.filter(literal >= F.least(F.lit(LITERAL_WORDS), "span")).select("hash", "item_id", "reading", "item_at")
    index = space.store(index, "index")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashes = [_hashes(read(text), slots=n > 0) for n, read in enumerate(READINGS)]
    places = F.concat(*[_places(h, F.lit(n), strides) for n, (h, strides) in enumerate(zip(hashes, _lookups(items)))])
    looked_up = docs.select("doc_id", F.explode(places).alias("w")).select("doc_id", "w.stride", F.posexplode("w.hashes").alias("n", "hash"))
    hits = looked_up.select("doc_id", "hash", (F.col("n") * F.col("stride")).alias("at")).join(index, "hash")
    hits = hits.groupBy("doc_id", "item_id", "reading", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("hits"))
    hits = space.store(hits, "hits")

    held = docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    held = space.store(held.select("doc_id", _readings(F.col("text"))), "held")
    pairs = hits.join(items.withColumnRenamed("words", "item"), ["item_id", "reading"]).join(held, ["doc_id", "reading"])

    def most(pairs: Column) -> Column:
        shared = lambda r: F.when(F.col("reading") == 0, r["end"] - r["start"]).otherwise(_shared(pairs, r))
        return F.array_max(F.transform(_runs(pairs, F.col("hits")), shared))

    shared = bind(_aligned(F.col("words"), F.col("item"), F.col("shift")), most)
    pairs = pairs.select("doc_id", "item_id", F.struct(shared.alias("shared_words"), F.size("item").alias("item_words")).alias("best"))
    pairs = pairs.filter(F.col("best.shared_words") >= F.least(F.lit(SHARED_WORDS), "best.item_words"))
    return pairs.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    space = Workspace(docs.sparkSession, "clean")
    leaked = space.store(find_leaks(docs, items).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return find_leaks(*[spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "benchmark")])
