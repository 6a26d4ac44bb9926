"""Strict parsers for string columns. Invalid input returns null and never raises an error.

Spark's casts are lenient: they accept ``" 7 "`` as an integer, ``NaN`` as a number and
``2025`` as a timestamp. Input is therefore validated with a regex, and the cast only converts it.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, keeping matching linear on long malformed input.
INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = (
    r"[ \t\r\n]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+"
)
DATETIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
FRACTIONAL_SECONDS_PATTERN = r"(?:\.[0-9]{1,9})?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def integer(text: Column) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits. Whitespace is not allowed."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def number(text: Column, data_type: str = "double") -> Column:
    """Parse an ASCII decimal as a finite ``data_type`` value, ignoring surrounding whitespace."""
    value = _cast_if_matches(text, NUMBER_PATTERN, data_type)
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def instant(text: Column) -> Column:
    """Parse a valid UTC timestamp in ``yyyy-MM-ddTHH:mm:ssZ`` format."""
    return _cast_if_matches(text, f"{DATETIME_PATTERN}Z", "timestamp")


def fractional_instant(text: Column) -> Column:
    """Parse a UTC timestamp with up to nine fractional digits, truncating to milliseconds."""
    timestamp = _cast_if_matches(
        text, f"{DATETIME_PATTERN}{FRACTIONAL_SECONDS_PATTERN}Z", "timestamp"
    )
    return F.timestamp_millis(F.unix_millis(timestamp))
