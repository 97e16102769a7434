"""Audit cumulative counters for missed events, double counting and integer overflow."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
    window,
)

from adtally.functions.metrics import all_not_null, safe_divide
from adtally.functions.times import timestamp_ntz_literal
from adtally.functions.totals import coalesce_zero, total
from adtally.operators.batches import compute_batch_stats
from adtally.operators.ordered import with_ordered_measures, running_sum
from adtally.operators.versions import standing_writes
from adtally.session import materialize

INT_MAX = 2**31 - 1


def count_missed_late_events(events: DataFrame) -> DataFrame:
    """Count, per publisher, the late-arriving events that refreshes run on the hour would miss.

    An event is missed if the cursor is already at or past its ``ts`` in the first run that can read it.
    """
    is_missed = _is_missed(timedelta(0))
    loss_columns = {
        "lost_clicks": "clicks",
        "lost_applies": "apply_count",
        "lost_cost": "cost",
    }
    return (
        _with_first_run_cursor(events)
        .groupBy("publisher_id")
        .agg(
            count("*").alias("event_count"),
            count_if(is_missed).alias("lost_events"),
            safe_divide(count_if(is_missed), count("*")).alias("lost_share"),
            *[
                total(when(is_missed, col(source))).alias(name)
                for name, source in loss_columns.items()
            ],
        )
    )


def count_missed_events_by_lookback(
    events: DataFrame,
    lookback_minutes: Sequence[int] = (0, 5, 60, 360, 1440, 4320, 10080),
) -> DataFrame:
    """Return the events and cost that hourly refreshes would still miss for each lookback window behind the cursor."""

    def aggregate_missed(minutes: int) -> Column:
        is_missed = _is_missed(timedelta(minutes=minutes))
        return struct(
            lit(minutes).alias("lookback_minutes"),
            count_if(is_missed).alias("lost_events"),
            safe_divide(count_if(is_missed), count("*")).alias("lost_share"),
            total(when(is_missed, col("cost"))).alias("lost_cost"),
        )

    lookback_stats = _with_first_run_cursor(events).agg(
        array(*map(aggregate_missed, lookback_minutes)).alias("choices")
    )
    return lookback_stats.select(inline("choices"))


def _with_first_run_cursor(events: DataFrame) -> DataFrame:
    """Add the ``cursor`` of the first hourly run that can read each event. Only one row per run is sorted."""
    # The offset assigns a row written exactly on the hour to that hour's run.
    events_with_run = events.withColumn(
        "run", window("written_at", "1 hour", startTime="1 microsecond")["end"]
    )
    earlier_runs = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = events_with_run.groupBy("run").agg(F.max("ts").alias("last_ts"))
    return events_with_run.join(
        materialize(
            runs.select("run", F.max("last_ts").over(earlier_runs).alias("cursor"))
        ),
        "run",
    )


def _is_missed(lookback: timedelta) -> Column:
    ts, cursor = col("ts"), col("cursor")
    return when(ts <= cursor, cursor - ts >= lit(lookback)).otherwise(
        ts.isNull() & cursor.isNotNull()
    )


def reconcile_campaigns(events: DataFrame, writes: DataFrame) -> DataFrame:
    """Reconcile each campaign's counters with the source, assuming a refresh before and after ``writes``.

    A refresh never retracts earlier counts, so an update with a ``ts`` after the cursor is ``recounted``,
    and a write at or before the cursor is ``missed``.
    """
    cursor = compute_batch_stats(events).first().last_ts
    is_new = (
        lit(True)
        if cursor is None
        else coalesce(col("ts") > timestamp_ntz_literal(cursor), lit(False))
    )
    value_columns = ["campaign_id", "clicks", "apply_count"]
    original = col("original")
    write = col("write")
    joined = events.select("event_id", struct(*value_columns).alias("original")).join(
        standing_writes(writes, "ts", *value_columns).select(
            "event_id", "ts", struct(*value_columns).alias("write")
        ),
        "event_id",
        "full",
    )

    def flag_version(
        row: Column, counted: Column, current: Column, recounted: Column
    ) -> Column:
        flags = [
            counted.alias("counted"),
            current.alias("current"),
            recounted.alias("recounted"),
        ]
        return struct(row.alias("version"), *flags)

    def sum_if(flag: str, name: str) -> Column:
        return total(when(col(flag), col("version")[name]))

    versions = array(
        flag_version(
            original, counted=lit(True), current=write.isNull(), recounted=lit(False)
        ),
        flag_version(
            write,
            counted=is_new,
            current=lit(True),
            recounted=is_new & original.isNotNull(),
        ),
    )
    return (
        joined.select(inline(versions))
        .filter(all_not_null("version.campaign_id"))
        .groupBy("version.campaign_id")
        .agg(
            sum_if("counted", "clicks").alias("counted_clicks"),
            sum_if("current", "clicks").alias("source_clicks"),
            sum_if("counted", "apply_count").alias("counted_applies"),
            sum_if("current", "apply_count").alias("source_applies"),
            count_if("recounted").alias("recounted"),
            count_if(~col("counted")).alias("missed"),
        )
        .withColumn(
            "balanced",
            expr("counted_clicks = source_clicks AND counted_applies = source_applies"),
        )
    )


def find_counter_overflows(
    events: DataFrame, opening_totals: DataFrame, limit: int = INT_MAX
) -> DataFrame:
    """Find campaigns whose impression counter ever exceeds ``limit``, and the first event at which it does.

    The opening total plus all positive impressions is an upper bound on the counter, so events are
    sorted only for campaigns whose bound exceeds the limit.
    """
    campaign_events = events.filter(all_not_null("campaign_id")).select(
        "campaign_id", "written_at", "event_id", "impressions"
    )
    opening_total = col("opening_total")
    at_risk_campaigns = materialize(
        campaign_events.groupBy("campaign_id")
        .agg(
            total("impressions").alias("net"),
            total(greatest("impressions", lit(0))).alias("gross"),
        )
        .join(opening_totals, "campaign_id", "left")
        .withColumn("opening_total", coalesce_zero("total_impressions").cast("bigint"))
        .filter(opening_total + col("gross") > limit)
        .select(
            "campaign_id",
            opening_total,
            (opening_total + col("net")).alias("final_total"),
        )
    )
    order_columns = ["written_at", "event_id"]
    candidates = materialize(campaign_events.join(at_risk_campaigns, "campaign_id"))
    overflow_columns = ["first.event_id", "first.written_at", "first.total_at_overflow"]
    return (
        with_ordered_measures(
            candidates, ["campaign_id"], order_columns, added=running_sum("impressions")
        )
        .withColumn("total_at_overflow", opening_total + col("added"))
        .filter(col("total_at_overflow") > limit)
        .groupBy("campaign_id", "opening_total", "final_total")
        .agg(F.min(struct(*order_columns, "total_at_overflow")).alias("first"))
        .select("campaign_id", "opening_total", *overflow_columns, "final_total")
    )
