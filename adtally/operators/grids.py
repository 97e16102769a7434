"""Fill missing hours or dates in sparse aggregates, so that charts and rolling sums have no gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from adtally.functions.totals import coalesce_zero

HOURS_PER_WEEK = 168


def fill_missing_hours(hourly_totals: DataFrame, key: str) -> DataFrame:
    """Return one row per key and ``slot`` (the zero-based hour of the week), filling missing totals with 0.

    ``hourly_totals`` must have at most one row per key and slot, which bounds the size of each key's map.
    """
    total_columns = [
        name for name in hourly_totals.columns if name not in (key, "slot")
    ]
    totals_by_slot = map_from_entries(
        collect_list(struct("slot", struct(*total_columns)))
    )
    return (
        hourly_totals.groupBy(key)
        .agg(totals_by_slot.alias("week"))
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .withColumn("cell", try_element_at("week", col("slot")))
        .select(
            key,
            "slot",
            *[coalesce_zero(f"cell.{name}").alias(name) for name in total_columns],
        )
    )


def fill_missing_dates(
    daily_totals: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Return one row per key and date from the key's first date to its last, with totals of 0 in added rows."""
    total_columns = [
        name for name in daily_totals.columns if name not in (key, date_column)
    ]
    day = col(date_column)
    gap_end = date_sub(lead(day).over(Window.partitionBy(key).orderBy(day)), 1)
    return (
        daily_totals.withColumn("_until", coalesce(gap_end, day))
        .withColumn("_date", explode(sequence(day, "_until")))
        .select(
            key,
            col("_date").alias(date_column),
            *[
                when(col("_date") == day, col(name)).otherwise(0).alias(name)
                for name in total_columns
            ],
        )
    )
