"""Forecast each publisher's clicks for every hour of a week."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    get,
    lit,
    pmod,
    timestamp_add,
    when,
)

from adtally.functions.metrics import all_not_null, safe_divide
from adtally.functions.times import timestamp_ntz_literal, seconds_between
from adtally.functions.totals import total
from adtally.operators.grids import HOURS_PER_WEEK, fill_missing_hours
from adtally.session import materialize


def forecast_week(
    events: DataFrame,
    start: datetime,
    history_weeks: int = 7,
    decay: float = 0.85,
    prior_events: int = 2000,
) -> DataFrame:
    """Return ``forecast_clicks`` for the 168 hours from ``start``, along with the ``actual_clicks`` observed so far.

    The forecast is a weekly level multiplied by day-of-week and hour-of-day shares. The level is an exponentially
    weighted mean of past weeks, each weighted ``decay`` times the following week. A publisher's own seasonality
    and the global seasonality have equal weight when it has ``prior_events`` events. Data at or after ``start``
    never leaks into the forecast.
    """
    hourly_totals = materialize(
        _aggregate_by_hour_of_week(events, start, history_weeks, decay)
    )
    clicks_by_slot = dict(hourly_totals.groupBy("slot").sum("past_clicks").collect())
    global_profile = np.array(
        [clicks_by_slot.get(slot, 0) for slot in range(HOURS_PER_WEEK)]
    ).reshape(7, 24)

    slot = col("slot")
    publisher_window = Window.partitionBy("publisher_id")
    day_share = _smoothed_share(
        (slot / 24).cast("int"), global_profile.sum(axis=1), prior_events
    )
    hour_share = _smoothed_share(slot % 24, global_profile.sum(axis=0), prior_events)
    return (
        fill_missing_hours(hourly_totals, "publisher_id")
        .withColumn("evidence", F.sum("past_events").over(publisher_window))
        .filter(col("evidence") > 0)
        .select(
            "publisher_id",
            timestamp_add("HOUR", slot, timestamp_ntz_literal(start)).alias(
                "hour_start"
            ),
            "actual_clicks",
            (F.sum("level").over(publisher_window) * day_share * hour_share).alias(
                "forecast_clicks"
            ),
        )
    )


def _aggregate_by_hour_of_week(
    events: DataFrame, start: datetime, history_weeks: int, decay: float
) -> DataFrame:
    """Aggregate historical and actual clicks by publisher and ``slot``, the hour of week relative to ``start``."""
    ts = col("ts")
    clicks = col("clicks")
    week = col("week")
    in_range = (ts >= timestamp_ntz_literal(start - timedelta(weeks=history_weeks))) & (
        ts < timestamp_ntz_literal(start + timedelta(weeks=1))
    )
    hour_offset = floor(seconds_between(timestamp_ntz_literal(start), ts) / 3600)
    is_past = week < 0
    week_weight = F.pow(decay, -week - 1) / sum(
        decay**age for age in range(history_weeks)
    )
    return (
        events.filter(all_not_null("publisher_id") & (clicks >= 0) & in_range)
        .withColumn("week", floor(hour_offset / HOURS_PER_WEEK))
        .groupBy(
            "publisher_id", pmod(hour_offset, HOURS_PER_WEEK).cast("int").alias("slot")
        )
        .agg(
            count_if(is_past).alias("past_events"),
            total(when(is_past, clicks)).alias("past_clicks"),
            total(when(is_past, clicks * week_weight)).alias("level"),
            total(when(~is_past, clicks)).alias("actual_clicks"),
        )
    )


def _smoothed_share(
    time_bucket: Column, global_clicks: np.ndarray, prior_events: int
) -> Column:
    """Return the share of a publisher's clicks in this day or hour bucket, shrunk towards the global share."""
    global_share = get(
        lit((global_clicks / max(global_clicks.sum(), 1)).tolist()), time_bucket
    )
    publisher_share = safe_divide(
        F.sum("past_clicks").over(Window.partitionBy("publisher_id", time_bucket)),
        F.sum("past_clicks").over(Window.partitionBy("publisher_id")),
    )
    return (publisher_share * col("evidence") + global_share * prior_events) / (
        col("evidence") + prior_events
    )
