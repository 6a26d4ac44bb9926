"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Sentinel values in epoch microseconds: before year 1 and after year 9999.
NEVER, FOREVER = -(10**17), 3 * 10**17


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // SECOND} seconds {duration.microseconds} microseconds"


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to epoch microseconds, treating naive datetimes as UTC."""
    return to_micros(dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH)


def floor_multiple(value: Column, step: int) -> Column:
    """Round ``value`` towards negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, step)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket of length ``interval``."""
    return F.timestamp_micros(
        floor_multiple(F.unix_micros(timestamp), to_micros(interval))
    )


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def time_literal(epoch_us: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_us).cast("bigint"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    epoch_days = F.unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()
    return F.date_from_unix_date(epoch_days.cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, truncating to seconds."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("timestamp_ntz'1970'")
    )
    return F.concat(F.translate(utc_ntz.cast("string"), " ", "T"), F.lit("Z"))
