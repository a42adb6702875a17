"""Address suggestions against a comparison of every pair."""

import unicodedata

from orderflow.operators.suggest import suggest_address_matches
from orderflow.plans import batch
from orderflow.sources import tables
from tests.compare import same_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def nearest(missing, gazetteer):
    plain = lambda text: [t for t in unicodedata.normalize("NFC", text).split(" ") if t]
    places = {}
    for address, rank, lat, lon in sorted(gazetteer, key=lambda r: r[:2]):
        places.setdefault(address, (lat, lon))
    for destination, drafts in missing:
        tokens = plain(destination)
        found = [(edits(" ".join(tokens), " ".join(plain(a))), a) for a in places if plain(a)[:2] == tokens[:2]]
        best = min(found, default=(9, None))
        yield (destination, drafts, best[1], best[0], *places[best[1]]) if best[0] <= 2 else (destination, drafts, None, None, None, None)


def test_suggestions_equal_brute_force(spark, odd):
    gazetteer = [tuple(r) for r in tables.gazetteer(spark, odd).select("address", "rank", "lat", "lon").collect()]
    missing = [tuple(r) for r in batch.ungeocoded_addresses(spark, odd).collect()]
    assert same_rows(batch.suggest_address_matches(spark, odd).collect(), list(nearest(missing, gazetteer))) == []


def test_suggestions_for_odd_texts(spark):
    known = ["A B", "A B c", "A B cd", "A B street 12", "A B street 21", "A C street 12", "Solo", "가람시 중내구 길", "", "A B 𝒳𝒳𝒳"]
    gazetteer = [(a, rank, None if a == "A B" else float(rank), 2.0) for a in known for rank in (2, 1)]
    asked = [" A  B ", "A B street 11", "A B STREET 12", "A B xstreet 1", "Solo ", "Other", "A D street 12", "A B ef", "A B 𝒳",
             unicodedata.normalize("NFD", "가람시 중내구 길"), "", "A B treet 2"]
    missing = [(a, 1) for a in asked]
    frames = [(missing, "delivery_destination string, drafts long"), (gazetteer, "address string, rank int, lat double, lon double")]
    found = suggest_address_matches(*[spark.createDataFrame(*frame) for frame in frames]).collect()
    assert same_rows(found, list(nearest(missing, gazetteer))) == []
