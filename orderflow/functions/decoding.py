"""Column expressions that read order fields out of a parsed JSON message.

A message is parsed once into ``map<string,string>``: every field's raw text,
with JSON strings unescaped and numbers kept as their literal text. The typed
values are then derived with the lenient rules of a default JSON object mapper:
numbers may be quoted, a missing or null number is 0, a float charge is
truncated toward zero, and a date is either ISO text with an offset or epoch
milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schema import LOCAL_OFFSET_MINUTES

FIELD_MAP_TYPE = T.MapType(T.StringType(), T.StringType())

# Plain decimal number text: optional sign, digits with an optional fraction, and
# an optional exponent. Text such as "1,200", "abc" or "NaN" does not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO local date-time with a T or a space, an optional fraction and an offset.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)
_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
EPOCH_MILLIS_PATTERN = r"^-?[0-9]+$"
# Timestamps count microseconds in 64 bits; times up to a day short of that can be shifted.
_MOST_MILLIS = (1 << 63) // 1000 - 86_400_000

_NTZ_EPOCH = "1970-01-01 00:00:00"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_fields(messages: DataFrame, value: str, text_fields: list[str]) -> DataFrame:
    """``messages`` with ``_fields``, the JSON object in ``value`` as a map of field name
    to raw text; null when the value is null, not JSON, not an object, or holds an object
    or array in a text field.

    The reader ignores what follows a complete value. So the message is read as the
    only element of an array, where only a ``]`` of its own could end the array early.
    A message with such a bracket, or with a nested object, is also read as the field
    of an object. That reading fails at the bracket, and it gives the compact JSON text,
    which tells nested values from texts that look like them.
    """
    text = F.col(value)
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(FIELD_MAP_TYPE), _STRICT)
    compact = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), FIELD_MAP_TYPE, _STRICT).getItem("v")
    nested = compact.rlike(f'"({"|".join(text_fields)})":[{{\\[]')
    brackets = text.contains("]") | (F.locate("{", text, 3) > 0)
    whole = F.when(brackets, F.coalesce(~nested, F.lit(False))).otherwise(F.lit(True))
    # A column of its own, so each message is read once, not at every use below.
    read = messages.withColumn("_found", found)
    return read.withColumn("_fields", F.when((F.size("_found") == 1) & whole, F.get("_found", F.lit(0)))).drop("_found")


def has_exactly(fields: Column, known: list[str]) -> Column:
    """True when the parsed object holds the ``known`` names once each and in that order, as
    producers write them. Such a message needs no closer look at its names."""
    return F.map_keys(fields) == F.array(*[F.lit(k) for k in known])


def last_values(fields: Column) -> Column:
    """``fields`` with the last value of every name that occurs more than once."""
    names = F.array_distinct(F.map_keys(fields))
    backwards = F.reverse(F.map_keys(fields)), F.reverse(F.map_values(fields))
    last = F.transform(names, lambda k: F.get(backwards[1], F.array_position(backwards[0], k).cast("int") - 1))
    return F.when(F.size(names) < F.size(F.map_keys(fields)), F.map_from_arrays(names, last)).otherwise(fields)


def has_unknown_field(fields: Column, known: list[str]) -> Column:
    """True when the parsed object holds a field name outside ``known``."""
    return F.size(F.array_except(F.map_keys(fields), F.array(*[F.lit(k) for k in known]))) > 0


def number_or_zero(text: Column) -> Column:
    """A JSON number or quoted number as double; 0 when missing or null; null when
    the text is not a number."""
    return F.when(text.isNull(), F.lit(0.0)).when(
        text.rlike(NUMBER_PATTERN), text.try_cast("double")
    )


def is_finite(x: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def truncated_int(x: Column) -> Column:
    """Double truncated toward zero to int; null outside the int range."""
    return F.when(
        (x >= F.lit(-2147483648.0)) & (x < F.lit(2147483648.0)), x.try_cast("int")
    )


def order_time_parts(text: Column) -> dict[str, Column]:
    """The pieces of an order time that :func:`local_order_time_from_parts`
    needs. Select them in a projection of their own, so each is computed once per
    row rather than once per use inside a conditional branch."""
    return {
        "_time_text": text,
        "_time_is_text": F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False)),
        "_time_offset": F.translate(F.regexp_extract(text, _OFFSET_PATTERN, 1), ":", ""),
        "_time_local": F.regexp_extract(text, r"^.{19}(\.[0-9]{1,3})?", 0),
    }


def local_order_time_from_parts(offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """The order time as local wall time at ``offset_minutes`` east of UTC, cut to
    milliseconds, as timestamp_ntz; null when the text is not a valid time.

    Accepts ISO text with an offset (``2025-03-04T12:00:00.123456+0900``, a space
    in place of the ``T``, ``Z`` or ``+00:00``) and integer epoch milliseconds.
    Reads the columns of :func:`order_time_parts`.
    """
    text = F.col("_time_text")
    offset = F.col("_time_offset")
    # A minute's 60th second, which only the slower function knows, starts the next one.
    local = F.coalesce(F.col("_time_local").try_cast("timestamp_ntz"), local_text_time(F.col("_time_local")))
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(offset, 2, 2).try_cast("int")
    minutes = F.when(F.length(offset) == 5, F.substring(offset, 4, 2).try_cast("int")).otherwise(F.lit(0))
    offset_min = F.when(offset == "Z", F.lit(0)).otherwise(sign * (hours * 60 + minutes))
    from_text = F.timestamp_add("MINUTE", F.lit(offset_minutes) - offset_min, local)

    millis = text.try_cast("long")
    millis = F.when(millis.between(-_MOST_MILLIS, _MOST_MILLIS), millis + F.lit(offset_minutes * 60 * 1000))
    from_millis = F.timestamp_add("MILLISECOND", millis, F.lit(_NTZ_EPOCH).cast("timestamp_ntz"))

    return F.when(F.col("_time_is_text"), from_text).when(text.rlike(EPOCH_MILLIS_PATTERN), from_millis)


def local_text_time(text: Column) -> Column:
    """Local date-time text ``yyyy-MM-dd HH:mm:ss[.fff]`` (no offset) as
    timestamp_ntz, cut to milliseconds; null when invalid."""
    ms = F.rpad(F.regexp_extract(text, r"^.{19}\.([0-9]{1,3})", 1), 3, "0").try_cast("int")
    seconds = ((F.substring(text, 18, 2).try_cast("int") * 1000 + ms).try_cast("decimal(12,0)") / 1000).cast(
        "decimal(16,6)"
    )
    parsed = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).try_cast("int"),
        F.substring(text, 6, 2).try_cast("int"),
        F.substring(text, 9, 2).try_cast("int"),
        F.substring(text, 12, 2).try_cast("int"),
        F.substring(text, 15, 2).try_cast("int"),
        seconds,
    )
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"), parsed)
