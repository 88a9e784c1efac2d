"""Expressions on TIMESTAMP_NTZ values that give the same result in every session time zone.

`date_format` and `timestamp_diff` first convert a TIMESTAMP_NTZ to the session time zone, which shifts times that fall
in a daylight-saving gap, so they are not applied to timestamps here.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    extract,
    last_day,
    lit,
    make_dt_interval,
    regexp_extract,
    right,
    substring_index,
    trunc,
)

# An ISO date and time separated by a space or T. The capture group excludes the optional offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal with the wall-clock time of `value`."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse an ISO string as TIMESTAMP_NTZ. Any offset is dropped, not applied; invalid input returns null."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(timestamp_col).cast("date")


def format_month(timestamp_col: str) -> Column:
    """Format a timestamp column as yyyy-MM."""
    return substring_index(day_of(timestamp_col).cast("string"), "-", 2)


def month_bounds(day: Column) -> tuple[Column, Column]:
    """Return the first and last day of the month containing `day`."""
    return trunc(day, "month"), last_day(day)


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    return concat(
        format_timestamp_seconds(timestamp),
        right(extract(lit("second"), timestamp).cast("string"), lit(7)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed duration from `start` to `end` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def time_bucket_start(timestamp: Column, seconds: int) -> Column:
    """Return the start of the bucket containing `timestamp`. Buckets are `seconds` wide and restart at midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    width = make_dt_interval(secs=lit(seconds))
    return midnight + width * call_function("div", timestamp - midnight, width)
