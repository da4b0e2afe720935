"""Scalar column expressions: JSON, time arithmetic, geography and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ---- JSON -------------------------------------------------------------------------------

def unquote_json(text) -> Column:
    """If ``text`` is a JSON string literal, its content; otherwise ``text`` itself.

    ``get_json_object(s, '$')`` returns the unquoted content of a string literal, and
    the object text unchanged for an object, so one expression covers both shapes.
    """
    t = _c(text)
    inner = F.get_json_object(t, "$")
    return F.when(F.ltrim(t).startswith('"'), inner).otherwise(t)


def typed_attribute(parsed_doc: Column, name: str, type_tag: str = "S") -> Column:
    """The value under ``{"<name>": {"<type_tag>": value}}`` of a parsed typed-attribute doc."""
    return parsed_doc.getField(name).getField(type_tag)


# ---- time -------------------------------------------------------------------------------

def epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column (time-zone independent)."""
    return F.unix_micros(_c(ts))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def elapsed_whole(start, end, unit_seconds: int) -> Column:
    """Whole units elapsed from ``start`` to ``end``, truncated toward zero (599 s is 9 minutes)."""
    d = epoch_micros(end) - epoch_micros(start)
    unit = F.lit(unit_seconds * 1_000_000)
    return F.when(d >= 0, F.floor(d / unit)).otherwise(-F.floor(-d / unit)).cast("bigint")


def time_bucket(ts, bucket_seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp, for splitting long keyed series."""
    return F.floor(epoch_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# ---- geography ----------------------------------------------------------------------------

def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance on a sphere of radius 6371 km.

    Both places become points of the unit sphere; the straight line between them is the chord
    of the arc that is asked for.
    """
    def point(lat, lng) -> tuple[Column, Column, Column]:
        ring = F.cos(F.radians(_c(lat)))
        return ring * F.cos(F.radians(_c(lng))), ring * F.sin(F.radians(_c(lng))), F.sin(F.radians(_c(lat)))

    dx, dy, dz = (a - b for a, b in zip(point(lat1, lng1), point(lat2, lng2)))
    chord = F.sqrt(dx * dx + dy * dy + dz * dz)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def lerp(a, b, frac) -> Column:
    """Linear interpolation ``a + (b - a) * frac``."""
    a, b = _c(a), _c(b)
    return a + (b - a) * _c(frac)


# ---- text -------------------------------------------------------------------------------

def clean_name(name) -> Column:
    """A scraped station name without the notes ``[Conn: ...]``, ``Conn:Blue``, ``(First ...)`` and ``(Last ...)``.

    What stands around the notes is joined again with single spaces. Other brackets belong to the name.
    """
    around = F.split(_c(name), r"(?i)\[Conn:.*?\]|Conn:\S*|\((?:First|Last).*?\)|\s+")
    return F.array_join(F.filter(around, lambda part: part != ""), " ")


def decimal_text(x) -> Column:
    """Shortest decimal text of a double with at least one fractional digit (2500.5, 12000.0).

    Spark's double-to-text is already shortest in [1e-3, 1e7); outside that range it uses
    scientific notation (1.0E7), so there that text goes through a wide decimal, with all
    digits after the point for small values, and trailing zeros are stripped down to one.
    """
    v = _c(x)
    plain = v.cast("string")
    d = F.when(F.abs(v) < 1, plain.cast("decimal(38,37)").cast("string")).otherwise(plain.cast("decimal(38,2)").cast("string"))
    widened = F.regexp_replace(F.regexp_replace(d, r"0+$", ""), r"\.$", ".0")
    in_plain_range = (F.abs(v) < 1e7) & ((F.abs(v) >= 1e-3) | (v == 0))
    return F.when(v.isNull(), F.lit(None)).when(in_plain_range, plain).otherwise(widened)
