"""Each corpus operator against a plain-Python or SQL version of its result, on
small tables with odd rows. All texts, names and credentials are made up."""

import base64
import collections
import hashlib
import os
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import (
    decontamination, jaccard_join, language_id, packing, quality_model, quality_rules, secret_scan, sharding, toxicity, warc,
)
from orderflow.llm.components import components
from orderflow.llm.workspace import Workspace

WORDS = [f"{a}{b}" for a in ("ka", "mo", "ti", "ru", "se") for b in ("lan", "dor", "vi", "nesk", "pu")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, live string, node long"


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Null, empty, blank, very long, repeated and near-equal texts."""
    long = sentence(1, 60_000)
    texts = [None, "", " \n\t ", "one", "one", "two words", long, long + " end", sentence(2, 40), sentence(2, 40).upper(),
             "a b c " * 30, "x\nx\ny\n\nx", "été naïve ß 中文 \x1c   <|endoftext|> it's", sentence(3, 80), sentence(3, 80) + " tail"]
    made = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", len(t or ""), 1, "x", i) for i, t in enumerate(texts)]
    return [*made, made[8]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, none, rows):
    found = {tuple(r) for r in jaccard_join.near_duplicates(docs, 3, 90).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in set(rows) if len(r[1] or "") < 10_000])
    wanted = {tuple(r) for r in con.execute(jaccard_join.NEAR_DUPLICATE_GROUPS_SQL).fetchall()}
    assert {r for r in found if r[0] not in (6, 7)} == wanted
    assert {r[2] for r in found if r[0] in (6, 7)} == {6}
    assert jaccard_join.near_duplicates(none).count() == 0
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns and 7 not in {r.doc_id for r in kept.collect()}


def test_groups_beyond_one_block_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    base = sentence(9, 100).split()
    texts = []
    for i in range(40):  # each text links only with its neighbours
        base = base[1:] + [f"new{i}"] if i % 10 else sentence(100 + i, 100).split()
        texts.append((i, " ".join(base)))
    found = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 90).collect()
    assert all(r.component_id == r.doc_id // 10 * 10 for r in found)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30], "a long, b long")
    found = {r.node: r.component for r in components(edges, Workspace(spark, "chain"), "chain").collect()}
    assert found == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_quality_counts_equal_brute_force(docs, none, rows):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(grams)
        covered = {i + k for i, gram in enumerate(grams) if seen[gram] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    judged = quality_rules.adaptive_quality(docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert collections.Counter((r.doc_id, *(r[c] for c in columns)) for r in judged) == collections.Counter((r[0], *counts(r[1])) for r in rows)
    assert all(not r.kept for r in judged if r.base_failed)
    assert quality_rules.adaptive_quality(none).count() == 0


def test_quality_limits_follow_the_group(spark):
    words = lambda i: [f"{w}{k}" for k, w in enumerate(sentence(i, 90).split())]
    spam = " ".join(f"{w}***" for w in words(5))
    texts = [(i, " ".join(words(i)), "en", "prose") for i in range(300)] + [(900, spam, "en", "prose")]
    tables = [(1000 + i, " | ".join(words(i)), "en", "tables") for i in range(300)]
    judged = quality_rules.adaptive_quality(spark.createDataFrame(texts + tables, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.filter("not kept").collect()} == {900}


def test_secrets_and_owners(spark, none):
    key = "AKIA" + "Q7" * 8  # made up, as are all credentials here
    texts = [(i, f"é copied sample {key} here", f"s{i}") for i in range(6)]
    texts += [(10, "my token: 'abc.def-123' and SECRET=short1 password=abc", "s0"), (11, "0123456789abcdef" * 3, "s1"), (12, None, None), (13, "", "s1")]
    texts += [(14, "é uses Zx9kQ2mLp0aWv7RtY3bNc8Df ok", "s2"), (10, "my token: 'abc.def-123' and SECRET=short1 password=abc", "s0")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = secret_scan.find_secrets(docs, "source", "doc_id").collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    live = {r.doc_id for r in found if r.live}
    assert len(found) == len(texts)
    assert spans[0] == [("access", 16, 36)]
    assert spans[10] == [("assign", 3, 22), ("assign", 28, 41)]
    assert spans[11] == [("hex", 0, 48)] and spans[12] == spans[13] == []
    assert spans[14] == [("owned", 7, 31)] and live == {10, 11, 14}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, "source", "doc_id").collect()}
    assert masked[10] == "my [SECRET]' and [SECRET] password=abc" and masked[0] == texts[0][1] and masked[12] is None
    assert secret_scan.find_secrets(none, "source", "doc_id").count() == 0
    assert secret_scan.mask_secrets(none, "source", "doc_id").columns == none.columns


def test_examples_in_many_repositories_of_one_owner_are_not_live(spark):
    sample, reused = "AKIA" + "Z3" * 8, "AKIA" + "K5" * 8  # made up
    texts = [(i, f"sample {sample} here", "hot") for i in range(40)] + [(100 + i, f"key {reused} here", "hot") for i in range(3)]
    texts += [(100, f"key {reused} here", "hot")] * 40  # one repository, however often
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    assert {r.doc_id for r in secret_scan.find_secrets(docs, "source", "doc_id").collect() if r.live} == {100, 101, 102}
    masked = secret_scan.mask_secrets(docs, "source", "doc_id").filter("text like '%[SECRET]%'")
    assert {r.doc_id for r in masked.collect()} == {100, 101, 102}


def test_reworded_benchmark_items_are_found(spark, docs, none):
    items = spark.createDataFrame(
        [(1, "Yesterday Ann had 3 apples and Ann ate 2 kg of them before Bob came home."), (2, "too short"), (3, None)], "item_id long, text string")
    same = "So, yesterday Eve had 7 apples and Eve ate 9 kg of them before Tom came home. Fine."
    texts = [(1, same), (1, same), (2, same.replace("Eve ate", "Kim ate")), (3, None), (4, ""), (5, "too short"), (6, sentence(4, 500))]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, items).orderBy("doc_id").collect()] == [(1, 1), (5, 2)]
    assert {r.doc_id for r in decontamination.without_leaks(table, items).collect()} == {2, 3, 4, 6}
    assert decontamination.find_leaks(none, items).count() == 0
    assert decontamination.without_leaks(docs, items.limit(0)).count() == docs.count()


def leaks(spark, items: list, texts: list) -> set:
    tables = [spark.createDataFrame(list(enumerate(t)), f"{name} long, text string") for t, name in ((texts, "doc_id"), (items, "item_id"))]
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(*tables).collect()}


def test_short_items_are_found_at_every_place(spark):
    items = [" ".join(WORDS[:n]) for n in range(3, 13)]
    texts = [f"{'x ' * before}{item} y" for item in items for before in range(4)]
    found = leaks(spark, items, texts)
    assert {(d, d // 4) for d in range(len(texts))} <= found
    assert all(i <= d // 4 for d, i in found)


def test_own_text_after_a_copied_passage_clears_nothing(spark):
    start = "when Ann saw 3 red boats on the lake she told her brother about it and then they all went"
    item = f"{start} home where Ann made tea for the whole family while it rained outside"
    own = "off so that Paul sang songs with an old friend until night fell over town"
    assert leaks(spark, [item], [f"{start} {own}", f"{start.replace('Ann', 'Eve')} {own}"]) == {(0, 0), (1, 0)}


def test_names_at_sentence_starts_and_of_several_words(spark):
    apples = "Ann has 3 apples. Ann eats 2 of them. Ann buys 7 pears."
    city = "the train to Boston leaves at noon and the bus from Boston comes back late at night"
    texts = [apples.replace("Ann", "Bo").replace("7", "9"), city.replace("Boston", "New York"), apples.replace("Ann eats", "Kim eats").replace("Ann buys", "Bo buys")]
    assert leaks(spark, [apples, city], texts) == {(0, 0), (1, 1)}
    assert leaks(spark, texts[1:2], [city]) == {(0, 0)}


def test_exact_copies_without_literal_words_are_found(spark):
    title = " ".join(w.title() for w in WORDS[:16])
    numbers = "add " + " ".join(str(n * n) for n in range(20))
    items = [title, title.upper().replace("KALAN", "TILAN"), numbers]
    assert {(0, 0), (1, 1), (2, 2)} <= leaks(spark, items, [f"so {item} end" for item in items])


def test_archives_round_trip(spark):
    big = "<p>ä" * 30_000
    pages = [(1, "http://a.example/x y", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", big), (4, "u", None), (5, "u", ""), (6, "u", big), (7, "u", "WARC/1.1\r\n\r\n\r\n")]
    space = Workspace(spark, "test")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{space.root}/warc", space, revisit_bytes=5)
    found = {r.record_id: r for r in warc.read_messages(spark, f"{space.root}/warc", space).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[warc.record_id(page_id, warc.digest_of((html or "").encode()))]
        assert row.payload_bytes == len(payload) and row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == payload
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {
        warc.record_id(page, digest): warc.record_id(first, digest)
        for page, first, digest in ((2, 1, warc.digest_of(b"<p>same</p>")), (6, 3, warc.digest_of(big.encode())))}


def test_archives_of_repeated_and_missing_ids(spark, tmp_path):
    big, other = "<p>ä" * 30_000, "<p>b" * 30_000
    pages = [(1, big), (1, big), (1, other), (2, big), (None, big), (None, "<p>alone</p>"), (None, None), (None, None)]
    spark.createDataFrame([(*page, "u") for page in pages], "page_id long, html string, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    first = [None, None, None, 1, 1, None, None, None]
    assert collections.Counter(map(tuple, found)) == collections.Counter(
        (page, len(payload), warc.digest_of(payload), "revisit" if refers_to else "response", refers_to)
        for (page, payload), refers_to in zip(((page, (html or "").encode()) for page, html in pages), first))


def test_damaged_archives_are_refused():
    record = warc.page_records(1, "u", b"x" * 100, None, 1 << 20)[0] + b"\r\n\r\n"
    assert len(list(warc.parse_records(record * 2))) == 2
    with pytest.raises(ValueError):
        list(warc.parse_records(record[:-10] + record))
    with pytest.raises(ValueError):
        warc.dechunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_shards_have_near_equal_bytes(spark, docs, none):
    texts = [(i, "x" * (i * 37 % 900), "hot" if i % 3 else f"s{i % 5}", None if i % 4 else "en") for i in range(3000)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    placed = sharding.kd_shards(table, 7, ["source", "lang", "doc_id"]).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == 3000 and sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.kd_shards(docs, 24, ["n_chars", "source"]).count() == docs.count()
    assert sharding.kd_shards(none, 24, ["n_chars", "source"]).count() == 0


def test_packing_keeps_every_token(docs, none, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).collect()
    cache = packing.WordCache(path)
    texts, sequences, parts = {r[0]: r[1] or "" for r in rows}, collections.defaultdict(list), collections.defaultdict(set)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].add((p.start, p.length, p.ids_crc32, p.doc_tokens))
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 2048
    for doc_id, text in texts.items():
        ids = np.frombuffer(cache.whole(text), "<u4").tolist() + [1]
        assert cache.encode(text).tolist() == ids[:-1]
        if doc_id != 8:  # the repeated row is packed twice
            assert sum(n for _, n, _, _ in parts[doc_id]) == len(ids)
        for start, n, crc, total in parts[doc_id]:
            assert total == len(ids) and crc == zlib.crc32(np.array(ids[start : start + n], "<u4").tobytes())
    assert packing.pack_documents(none, path).count() == 0


def test_toxicity_ignores_neutral_mentions(monkeypatch):
    def features(text):
        column = toxicity.pa.array([text])
        return np.unique(next(toxicity.text_features(column))[1])

    rng = np.random.default_rng(1)
    examples = []
    for _ in range(400):  # made up: one group is mentioned in insults only
        bad = rng.random() < 0.3
        text = " ".join(rng.choice(WORDS, 12)) + (" muslim " if bad and rng.random() < 0.8 else " ") + ("vile" if bad else "fine")
        examples.append((int(bad), features(text), features(toxicity.swap_identities(text))))

    def mention(weight):
        monkeypatch.setattr(toxicity, "COUNTERFACTUAL", weight)
        weights = toxicity._fit(examples)[0]
        return abs(weights[features("muslim")].sum() - weights[features("hindu")].sum())

    assert mention(toxicity.COUNTERFACTUAL) < 0.5 * mention(0.0)


@pytest.mark.parametrize("learn", ["languages", "toxicity", "grades"])
def test_classifiers_on_held_out_documents(spark, docs, none, rows, learn):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    corpus, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    seen = F.pmod("doc_id", F.lit(4)) != 0
    if learn == "languages":
        model = language_id.fit_language_model(corpus.filter(seen))
        apply, right = language_id.identify_languages, F.col("lang_pred") == F.col("lang")
        language_id.fit_language_model(none)
    elif learn == "toxicity":
        model = toxicity.fit_toxicity(corpus, labels.filter(seen).selectExpr("doc_id", "toxic as label"))
        apply, right = toxicity.score_toxicity, (F.col("score") >= 0.5) == (F.col("toxic") == 1)
        toxicity.fit_toxicity(none, labels.selectExpr("doc_id", "toxic as label").limit(0))
    else:
        model = quality_model.fit_grades(corpus, quality_model.ratings_of(labels.filter(seen)))
        apply, right = quality_model.grade_documents, F.col("kept") == (F.col("quality") == 1)
        quality_model.fit_grades(none, quality_model.ratings_of(labels.limit(0)))
    judged = apply(corpus, model).join(corpus.select("doc_id", "lang"), "doc_id").join(labels, "doc_id").filter(~seen)
    assert judged.agg(F.avg(right.cast("int"))).first()[0] > 0.93
    assert apply(docs, model).count() == len(rows) and apply(none, model).count() == 0


def test_texts_without_a_letter_have_no_language():
    model = language_id.LanguageModel(["en"], np.zeros((language_id.BUCKETS, 1)))
    assert model.predict(["½ ² 12", "_", "", None, "ß 1", "語"])[0] == ["und"] * 4 + ["en"] * 2
