"""Split event tables into batches by timestamp."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from adtally.functions.times import timestamp_ntz_literal


def filter_after_cursor(
    events: DataFrame, cursor: datetime | None, or_untimed: bool = False
) -> DataFrame:
    """Return events strictly after the cursor, plus null timestamps if ``or_untimed``. With no cursor, return all."""
    if cursor is None:
        return events
    is_newer = col("ts") > timestamp_ntz_literal(cursor)
    return events.filter(is_newer | isnull("ts") if or_untimed else is_newer)


def compute_batch_stats(events: DataFrame) -> DataFrame:
    """Return one row with the batch's ``event_count`` and ``last_ts``, which is the next cursor."""
    return events.agg(count("*").alias("event_count"), F.max("ts").alias("last_ts"))


def get_time_range(
    df: DataFrame, column: str
) -> tuple[datetime | None, datetime | None]:
    """Return a column's min and max timestamps, for pruning the scan of a table that ``df`` is matched against."""
    return tuple(df.agg(F.min(column), F.max(column)).first())


def filter_written_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows written to the store at or before ``as_of``."""
    return df.filter(col("written_at") <= timestamp_ntz_literal(as_of))


def split_by_bounds(df: DataFrame, column: str, *bounds: datetime) -> list[DataFrame]:
    """Split into consecutive batches ending at each bound (inclusive), plus the remainder. Nulls go in the first."""
    timestamp = col(column)
    first_filter = timestamp.isNull() | (timestamp <= timestamp_ntz_literal(bounds[0]))
    middle_filters = [
        (timestamp > timestamp_ntz_literal(start))
        & (timestamp <= timestamp_ntz_literal(end))
        for start, end in pairwise(bounds)
    ]
    return [
        df.filter(condition)
        for condition in (
            first_filter,
            *middle_filters,
            timestamp > timestamp_ntz_literal(bounds[-1]),
        )
    ]
