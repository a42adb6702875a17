"""Column expressions used by the order jobs.

Every function takes and returns a ``Column`` built from Spark's own functions, so
the work stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.schema import AMOUNT_TYPE, COORDINATE_TYPE, LOCAL_OFFSET_TEXT, TOTAL_TYPE

# First two space-separated tokens of an address. Only U+0020 separates tokens;
# leading and repeated spaces are skipped.
_DISTRICT_PATTERN = r"^ *([^ ]+) +([^ ]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str) -> Column:
    """Calendar date of a local wall-clock timestamp (timestamp_ntz)."""
    return _col(ts).cast("date")


def month_number(ts: Column | str) -> Column:
    """Month of the local timestamp, 1 to 12."""
    return F.month(_col(ts))


def weekday_name(ts: Column | str) -> Column:
    """Full lower-case English weekday name, ``monday`` to ``sunday``."""
    return F.lower(F.date_format(_col(ts), "EEEE"))


def has_district(address: Column | str) -> Column:
    """True when the address holds at least two space-separated tokens."""
    return _col(address).rlike(r"^ *[^ ]+ +[^ ]")


def district(address: Column | str) -> Column:
    """The district of an address: its first two tokens joined by one space.

    Tokens are runs of characters other than U+0020, so tabs and other white space
    stay inside a token. The result is null when the address has fewer than two
    tokens.
    """
    a = _col(address)
    return F.when(
        has_district(a),
        F.concat_ws(
            " ",
            F.regexp_extract(a, _DISTRICT_PATTERN, 1),
            F.regexp_extract(a, _DISTRICT_PATTERN, 2),
        ),
    )


def exact_amount(x: Column | str) -> Column:
    """A price or charge as decimal(38,6), so sums are exact. Amounts of 1e32 and
    more don't fit and are null."""
    return _col(x).try_cast(TOTAL_TYPE)


def row_amount(x: Column | str) -> Column:
    """An exact amount as decimal(28,6), the type of single orders' amounts; null from
    1e22 on."""
    return _col(x).try_cast(AMOUNT_TYPE)


def _wall_text(ts: Column, between: str, digits: int) -> Column:
    """Date, ``between``, time and a fraction of so many digits. The text of a
    timestamp_ntz has no time zone, so the session's doesn't matter."""
    text = ts.cast("string")
    fraction = F.rpad(F.regexp_extract(text, r"\.([0-9]+)$", 1), digits, "0")
    seconds = F.regexp_extract(text, r"^[^.]*", 0)
    return F.concat(F.replace(seconds, F.lit(" "), F.lit(between)), F.lit("."), fraction)


def timestamp_text(ts: Column | str) -> Column:
    """Local time as ``yyyy-MM-dd HH:mm:ss.f``: trailing fraction zeros are cut,
    but one fraction digit always stays (``12:00:00.0``, ``12:05:00.12``)."""
    return F.regexp_replace(_wall_text(_col(ts), " ", 3), "0{1,2}$", "")


def geo_point(lat: Column | str, lon: Column | str) -> Column:
    """Coordinates nested as ``{lat, lon}``."""
    return F.struct(_col(lat).alias("lat"), _col(lon).alias("lon"))


def fixed_coordinate(x: Column | str) -> Column:
    """A double coordinate stored as decimal(17,14): the double's shortest decimal
    text, rounded half-up to 14 places."""
    return _col(x).cast(COORDINATE_TYPE)


def wire_timestamp(ts: Column | str, offset: str = LOCAL_OFFSET_TEXT) -> Column:
    """Local wall time in the producers' wire format, microseconds and a fixed
    offset, e.g. ``2025-03-04T12:00:00.123000+0900``."""
    return F.concat(_wall_text(_col(ts), "T", 6), F.lit(offset))


def delivery_fee(base: Column | str, distance: Column | str) -> Column:
    """Delivery fee: base fee plus 500 won per km, rounded half-even to tens."""
    return F.bround(_col(base) + F.lit(500) * _col(distance), -1).cast("int")


def local_wall_time(instant: Column | str, offset_minutes: int = 9 * 60) -> Column:
    """Wall-clock time at a fixed UTC offset for an instant (timestamp), as
    timestamp_ntz. Independent of the session time zone."""
    micros = F.unix_micros(_col(instant)) + F.lit(offset_minutes * 60 * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wall_time_instant(wall: Column | str, offset_minutes: int = 9 * 60) -> Column:
    """Microseconds since the epoch of a wall-clock time (timestamp_ntz) read at a
    fixed UTC offset."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(wall)) - F.lit(offset_minutes * 60 * 1_000_000)
