"""Suggest known addresses for addresses that have no geocoder candidate."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_EDITS = 2


@F.arrow_udf(T.StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in Unicode's composed form (NFC), for which Spark has no function."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def _compared(rows: DataFrame, address: str) -> DataFrame:
    """``rows`` with the comparable form of an address, cut after its second token:
    ``district`` and ``rest``. Runs of spaces count as one, outer ones not at all."""
    rows = rows.withColumn("_text", F.trim(F.regexp_replace(composed(F.col(address)), " +", " ")))
    rows = rows.withColumn("district", F.substring_index("_text", " ", 2))
    return rows.withColumn("rest", F.expr("substring(_text, length(district) + 1)")).drop("_text")


def _pieces(text: Column, length: Column, shifts: range) -> list[Column]:
    """The pieces of a text of ``length``, looked for in ``text`` at each shift.

    There is one piece more than edits are allowed, so a text within reach has one of
    them unchanged, moved by no more than the edits.
    """
    count = MOST_EDITS + 1
    found = []
    for k in range(count):
        start, end = F.floor(length * k / count), F.floor(length * (k + 1) / count)
        for shift in shifts:
            first = (start + shift + 1).cast("int")
            piece = F.substring(text, first, (end - start).cast("int"))
            inside = (first >= 1) & (end + shift <= F.length(text)) & (length >= 0)
            found.append(F.when(inside, F.struct(length.cast("int").alias("length"), F.lit(k).alias("k"), piece.alias("piece"))))
    return found


def suggest_address_matches(missing: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """For each row of ``missing`` (``delivery_destination``, ``drafts``) the gazetteer
    address of the same city and district that takes the fewest edits, with its best
    candidate's coordinates.

    An edit inserts, deletes or replaces one code point; ties go to the address that
    comes first in code point order. Without an address within ``MOST_EDITS`` the
    suggestion is null. Only addresses that share a piece of text are compared, so the
    work doesn't grow with the square of a district.
    """
    known = gazetteer.groupBy("address").agg(F.min_by(F.struct("lat", "lon"), "rank").alias("place"))
    known = _compared(known, "address")
    length = F.length("rest")
    known = known.select("*", F.explode(F.array(*_pieces(F.col("rest"), length, range(1)))).alias("key"))

    near = range(-MOST_EDITS, MOST_EDITS + 1)
    keys = F.array(*[piece for change in near for piece in _pieces(F.col("rest"), length + change, near)])
    asked = _compared(missing.select("delivery_destination"), "delivery_destination")
    asked = asked.select("delivery_destination", "district", F.col("rest").alias("asked"), F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))

    edits = F.levenshtein("asked", "rest", MOST_EDITS)
    pairs = asked.join(known, ["district", "key"]).withColumn("edit_distance", edits).filter("edit_distance >= 0")
    best = pairs.groupBy("delivery_destination").agg(F.min(F.struct("edit_distance", "address", "place")).alias("best"))
    return missing.join(best, "delivery_destination", "left").select(
        "delivery_destination",
        "drafts",
        F.col("best.address").alias("suggested_address"),
        "best.edit_distance",
        "best.place.lat",
        "best.place.lon",
    )
