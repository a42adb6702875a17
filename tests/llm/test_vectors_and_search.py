"""Whitening, fingerprints and ranked search against plain-Python versions, on small
tables with odd rows. All texts are made up for the tests."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest

from orderflow.llm import fingerprints, lexical_search, whitening

SCHEMA = "doc_id long, text string, score string, next_text int, block int"


def sentence(seed: int, n: int) -> str:
    words = [a + b for a in ("ka", "mo", "ti", "ru") for b in ("lan", "dor", "vi", "nesk")]
    return " ".join(np.random.default_rng(seed).choice(words, n))


@pytest.fixture(scope="module")
def rows():
    long = sentence(1, 30_000)
    texts = [None, "", " \n\t ", "one", "one", "Two words", long, long + " end", "été naïve ß 中文 x1 X1", "a,b;c", sentence(2, 60)]
    texts += [sentence(k, 40) for k in range(3, 40)]
    return [(5 * k + 3, text, "s", 1, 2) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    good = [(k, [float(v) for v in base[k % 200]]) for k in range(300)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    rows = [*good, good[7], (None, good[8][1])]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)).collect()
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    deviation = ((n * x - sums) ** 2).sum(1)
    expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * len(rows)
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        k = 8 if r.vec_id is None else r.vec_id
        assert (r.n, int(r.deviation)) == (n, int(deviation[k]))
        assert r.whitened * signs[r.component] == pytest.approx(expected[k, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum()) and r.identity_error < 1e-9


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    found = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in found] == [(1, 0, None, 0.0)] * 4
    uneven = whitening.whiten(spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0]), (3, [])], schema)).collect()
    assert {r.n for r in uneven} == {3} and {r.component for r in uneven} == {1, 2}


def test_large_squares_are_exact():
    numbers = np.array([[2**50 - 1, -3], [-(2**50), 2**40 + 1]])
    assert list(whitening._square_sums(numbers)) == [(2**50 - 1) ** 2 + 2**100, 9 + (2**40 + 1) ** 2]


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [fingerprints.BLOCK_BYTES, 3000])
def test_fingerprints_estimate_similarity(docs, rows, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", block)
    found = {r.doc_id: r for r in fingerprints.fingerprinted_edits(docs).collect()}
    texts = [r[1] or "" for r in rows]
    assert len(found) == len(rows)
    errors = []
    for k, (doc_id, *_) in enumerate(rows):
        text, following, r = texts[k], texts[(k + 1) % len(texts)], found[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, r.near_edited), (following, r.near_next)):
            a, b = shingles(text), shingles(other)
            errors.append(near - (len(a & b) / len(a | b) if a | b else 1))
    assert max(map(abs, errors)) < 0.2 and abs(np.mean(errors)) < 0.02
    assert found[18].fingerprint == found[23].fingerprint != found[28].fingerprint


def test_fingerprints_of_repeated_and_null_ids(spark):
    rows = [(None, "a b"), (1, "c d"), (1, "c d"), (None, "e f")]
    found = fingerprints.fingerprinted_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter(r.doc_id for r in found) == {None: 2, 1: 2}
    assert fingerprints.fingerprinted_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def best_documents(docs: list[tuple], items: dict, top: int = 10) -> set[tuple]:
    """Brute force: every document scored for every item."""
    pattern = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    terms = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc_id, collections.Counter(terms(text))) for doc_id, text in docs]
    total, n = sum(c.total() for _, c in counted), sum(bool(c) for _, c in counted)
    found = set()
    for item, text in items.items():
        scores = []
        for doc_id, counts in counted:
            m, score = 10 + 90 * counts.total() * n // max(1, total), 0
            for term in set(terms(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score}
    return found


@pytest.mark.parametrize("bucket, size", [(1024, lexical_search.QUERY_BYTES), (4, 100)])
def test_search_equals_brute_force(spark, docs, rows, monkeypatch, bucket, size):
    monkeypatch.setattr(lexical_search, "_BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", size)
    items = {1: sentence(5, 12), 2: "ONE x1", 3: "", 4: "unheard", 5: "naïve 中文", 6: sentence(90, 50), None: "two"}
    table = spark.createDataFrame([*items.items(), (1, items[1]), (3, None)], "item_id long, text string")
    found = {tuple(r) for r in lexical_search.search(docs, table).collect()}
    assert found == best_documents([r[:2] for r in rows], items)


def test_search_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(docs, none).count() == 0
    one = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), one).count() == 0


def test_jobs_over_a_folder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert whitening.whitened_embeddings(spark, folder).count() == 4 * vectors
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert fingerprints.document_fingerprints(spark, folder).count() == len(documents)
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()[:5]}
    found = {tuple(r) for r in lexical_search.benchmark_matches(spark, folder).collect() if r.item_id in items}
    assert found == best_documents([tuple(r) for r in documents], items)
