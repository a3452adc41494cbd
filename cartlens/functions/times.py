"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A cast alone would also accept date-only strings, surrounding whitespace, time zone suffixes and year zero.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SECONDS_PER_DAY = 86_400


def parse_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_invalid_timestamp(text: Column) -> Column:
    """Check whether text fails to parse as a timestamp. Null is not considered invalid."""
    return text.isNotNull() & parse_time(text).isNull()


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down (e.g. -2 hours gives -1)."""
    return F.floor((end - start).cast("long") / _SECONDS_PER_DAY)


def calendar_days(start: Column, end: Column) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(end.cast("date"), start.cast("date"))


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as a sortable ``yyyy-MM`` string."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_number(timestamp: Column) -> Column:
    """Count months since January of year zero, so that consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)
