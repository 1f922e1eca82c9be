"""Conversions between event times, epoch milliseconds and hourly partitions.

Timestamps are `timestamp_ntz` values interpreted as UTC. Spark's `date_format` and `date_trunc`
convert these through the session time zone, which shifts them on the day daylight saving time
starts, so this module uses only interval arithmetic and string operations.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwood.schema import FOLDER_COLUMNS

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000

# Matches e.g. 2025-07-01T08:15:00Z, with 0, 3 or 6 fractional digits. Year 0000 is invalid.
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3}|\.\d{6})?Z\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# 1-based start position and length of the year, month, day and hour in an event time string.
_PARTITION_SPANS = ((1, 4), (6, 2), (9, 2), (12, 2))


def parse_event_time(event_time: Column | str) -> Column:
    """Parse an event time string into a timestamp; null for other formats and invalid dates."""
    timestamp = F.substring_index(event_time, "Z", 1).try_cast("timestamp_ntz")
    return F.when(F.regexp_like(event_time, F.lit(_EVENT_TIME_PATTERN)), timestamp)


def format_event_time(timestamp: Column, digits: int = 3) -> Column:
    """Write a moment like 2025-07-01T08:15:00.000Z. Further fraction digits are cut off."""
    timestamp_str = timestamp.cast("string")
    date_part = F.substring(timestamp_str, 1, 10)
    time_part = F.substring(timestamp_str, 12, 8)
    fraction = F.rpad(F.substring(timestamp_str, 21, 6), digits, "0")
    return F.concat(date_part, F.lit("T"), time_part, F.lit("."), fraction, F.lit("Z"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_div(micros_between(F.expr(_EPOCH), timestamp), 1000)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * millis


def truncate_to_hour(event_time: Column | str) -> Column:
    """Truncate an event time string to the hour, preserving lexicographic order."""
    return F.substring(event_time, 1, 13)


def truncate_to_month(event_time: Column | str) -> Column:
    """Truncate an event time string to the month."""
    return F.substring(event_time, 1, 7)


def derive_partition_columns(event_time: Column | str) -> dict[str, Column]:
    """Derive zero-padded year, month, day and hour partition columns from an event time."""
    return {
        name: F.substring(event_time, start, length)
        for name, (start, length) in zip(FOLDER_COLUMNS, _PARTITION_SPANS, strict=True)
    }


def derive_partition_values(event_time: str) -> list[str]:
    """Derive partition values from a Python string, matching `derive_partition_columns`."""
    return [
        event_time[start - 1 : start - 1 + length] for start, length in _PARTITION_SPANS
    ]


def partition_path_from_event_time(event_time: Column | str) -> Column:
    """Build the partition path for an event time, e.g. 2025/07/01/08."""
    return F.concat_ws("/", *derive_partition_columns(event_time).values())


def partition_path_from_columns() -> Column:
    """Build the partition path from a row's partition columns, e.g. 2025/07/01/08."""
    return F.concat_ws("/", *FOLDER_COLUMNS)


def datetime_to_epoch_millis(timestamp: datetime | None = None) -> int:
    """Convert a datetime (default: now) to epoch milliseconds, treating naive values as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=UTC)
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def format_epoch_millis(millis: int) -> str:
    """Format epoch milliseconds as an event time string in Python, matching `format_event_time`."""
    timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=millis)
    return timestamp.isoformat(timespec="milliseconds") + "Z"
