"""Strict parsers for string columns. Malformed input returns null instead of raising.

Spark's casts accept more than the formats allow (a bare year, ``1d``, ``0x1p3``), so each string
is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.measures import finite_or_null

WHITE_SPACE = " \t\n\r\f\v"

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DECIMAL_COMMA_PATTERN = r"-?\d+(?:,\d+)?"
_STATION_TIME_PATTERN = r"(\d\d)/(\d\d)/((?!0000)\d{4})\s*;\s*(\d\d)\.(\d\d)\.(\d\d)"


def _full_match_pattern(pattern: str) -> str:
    return rf"^\s*{pattern}\s*\z"


def is_blank(text: Column) -> Column:
    """Return true if the string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (UTC by default) with optional ISO ``T``, fraction and offset."""
    with_timezone = F.when(
        text.rlike(_full_match_pattern(_TIMESTAMP_PATTERN)), F.concat(text, F.lit("Z"))
    )
    return with_timezone.when(
        text.rlike(_full_match_pattern(_TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN)), text
    ).try_cast("timestamp")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return F.when(
        text.rlike(_full_match_pattern(_NUMBER_PATTERN)),
        finite_or_null(text.try_cast("double")),
    )


def parse_station_timestamp(date: Column, time: Column) -> Column:
    """Parse a ``dd/MM/yyyy`` date and an ``HH.mm.ss`` time as a UTC timestamp."""
    text = F.concat(date, F.lit(";"), time)
    iso_text = F.regexp_replace(
        text, _full_match_pattern(_STATION_TIME_PATTERN), "$3-$2-$1 $4:$5:$6Z"
    )
    return F.when(
        text.rlike(_full_match_pattern(_STATION_TIME_PATTERN)), iso_text
    ).try_cast("timestamp")


def parse_comma_number(text: Column) -> Column:
    """Parse a number with an optional minus sign and a comma as the decimal separator."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.when(
        text.rlike(_full_match_pattern(_DECIMAL_COMMA_PATTERN)), normalized
    ).try_cast("double")


def split_lines(text: Column) -> Column:
    """Split a string into an array of non-empty lines without line terminators."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def expand_fields_once(**fields: Column) -> Column:
    """Expand to one column per field, evaluating each expression only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter on it, which
    doubles the cost of parsing. Spark does not push these filters below a generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in fields.items())))
    )
