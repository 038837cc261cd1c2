"""Type conversions for string fields in feeds. Each returns null for invalid input.

Spark's casts accept values that are invalid in a feed (`1d`, `NaN`, a bare year), so input is
validated against a regular expression before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_MINUTE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_STANDARD_TIMESTAMP = _MINUTE + r":[0-9]{2}(?:\.[0-9]+)?"
_EXTENDED_TIMESTAMP = _MINUTE + r"(?::[0-9]{2}(?:[.,][0-9]+)?)?"
_BASIC_TIMESTAMP = r"[0-9]{8}T[0-9]{4}(?:[0-9]{2}(?:[.,][0-9]+)?)?"
_TIMESTAMP_FIELDS = r"\A([0-9]{4})-?([0-9]{2})-?([0-9]{2})T([0-9]{2}):?([0-9]{2}):?"
_OFFSET = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def _bracketed(pattern: str) -> str:
    return rf"(?:\[\s*+{pattern}\]|\(\s*+{pattern}\))\s*+"


_VERTEX = _bracketed(rf"{_NUMBER}\s*+(?:,\s*+{_NUMBER}\s*+)++(?:,\s*+)?+")
_VERTICES = rf"{_VERTEX}(?:,\s*+{_VERTEX})*+(?:,\s*+)?+"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def blank_to_zero(text: Column) -> Column:
    """Replace the empty string with "0", leaving null and whitespace unchanged."""
    return F.regexp_replace(text, r"\A\z", "0")


def to_long(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing a sign and surrounding spaces."""
    return F.when(_matches(text, " *[+-]?[0-9]+ *"), text.try_cast("long"))


def to_double(text: Column) -> Column:
    """Parse a decimal number without commas, allowing a sign and surrounding spaces."""
    return F.when(_matches(text, f" *{_NUMBER} *"), text.try_cast("double"))


def to_instant(text: Column) -> Column:
    """Parse a basic or extended ISO 8601 calendar date and time; the offset defaults to UTC."""
    # Spark's cast needs the extended format, with seconds, a decimal point and a time zone.
    normalized = F.regexp_replace(text, _TIMESTAMP_FIELDS, "$1-$2-$3T$4:$5:")
    for pattern, replacement in (
        (":(?![0-9])", ":00"),
        (",", "."),
        (r"T[^Z+-]*\z", "$0Z"),
    ):
        normalized = F.regexp_replace(normalized, pattern, replacement)
    timestamp_text = F.when(_matches(text, _STANDARD_TIMESTAMP + _OFFSET), text).when(
        _matches(text, f"(?:{_EXTENDED_TIMESTAMP}|{_BASIC_TIMESTAMP}){_OFFSET}?"),
        normalized,
    )
    return timestamp_text.try_cast("timestamp")


def to_vertices(text: Column) -> Column:
    """Parse a vertex list string into an array of (easting, northing).

    Square and round brackets, trailing commas and omitted outer brackets are accepted. Each vertex
    needs at least two numbers; any extras are ignored. An empty list returns null.
    """
    eastings = F.regexp_extract_all(text, F.lit(r"[\[(]\s*+([^\s,\[(]++)"))
    northings = F.regexp_extract_all(text, F.lit(r"[\[(][^,\[(]++,\s*+([^\s,\])]++)"))
    vertices = F.arrays_zip(eastings, northings).cast(
        "array<struct<easting:double,northing:double>>"
    )
    return F.when(
        _matches(text, rf"\s*+(?:{_bracketed(_VERTICES)}|{_VERTICES})"), vertices
    )
