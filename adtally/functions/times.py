"""Date and timestamp arithmetic in UTC.

``date_trunc``, ``unix_timestamp`` and ``timestamp_diff`` convert through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    hour,
    lit,
    timestamp_add,
    unix_micros,
    weekday,
)

from adtally.functions.metrics import as_column


def parse_utc(text: str) -> datetime:
    """Parse an ISO-8601 string into a naive UTC datetime. A string without an offset is treated as UTC."""
    return _to_naive_utc(datetime.fromisoformat(text))


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Comparisons with it are pushed down to the scan."""
    return lit(_to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def in_time_range(
    ts: Column | str,
    start: datetime | None,
    end: datetime | None,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> Column:
    """Check that ``ts`` is between ``start - before`` and ``end + after``, inclusive. False if a bound is None."""
    if start is None or end is None:
        return lit(False)
    return as_column(ts).between(
        timestamp_ntz_literal(start) - lit(before),
        timestamp_ntz_literal(end) + lit(after),
    )


def zoned_to_utc(ts: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(ts), timestamp_ntz_literal(datetime(1970, 1, 1))
    )


def utc_date(ts: Column | str) -> Column:
    return as_column(ts).cast("date")


def iso_weekday(ts: Column | str) -> Column:
    """Return the ISO day of the week, where Monday is 1 and Sunday is 7."""
    return weekday(utc_date(ts)) + 1


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(utc_date(ts), weekday(utc_date(ts)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)").cast("double")


def time_buckets(ts: Column | str = "ts") -> dict[str, Column]:
    """Derive the ``hour`` and ``day_of_week`` columns from an event timestamp."""
    return {"hour": hour(ts), "day_of_week": iso_weekday(ts)}
