"""Overview reports: KPIs, subtotals for dashboard filters, and the quality funnel."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    grouping,
    inline,
    least,
    lit,
    struct,
    when,
)

from adtally.functions.metrics import efficiency_ratios, safe_divide
from adtally.functions.times import timestamp_ntz_literal
from adtally.functions.totals import TRAFFIC_COLUMNS, sum_columns, total, traffic_totals


def period_kpis(
    events: DataFrame, end: datetime, days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return volumes, spend and pooled efficiency ratios for each lookback of ``days`` before ``end``, and all time.

    The periods are nested, so each event, campaign and job counts toward the shortest period in which it
    appears and all longer ones. This gives exact distinct counts in a single scan, with one intermediate
    row per campaign and per job. Periods with no events still get a row.
    """
    days = sorted(days)
    period_names = [*(f"{num_days}d" for num_days in days), "all"]
    ts = col("ts")
    period_conditions = [
        (ts >= timestamp_ntz_literal(end - timedelta(days=num_days)))
        & (ts < timestamp_ntz_literal(end))
        for num_days in days
    ]
    shortest_period = coalesce(
        *[when(condition, index) for index, condition in enumerate(period_conditions)],
        lit(len(days)),
    )

    grouping_sets_df = (
        events.groupBy("campaign_id", "job_id", shortest_period.alias("period"))
        .agg(*traffic_totals())
        .withColumn("since", col("period"))
        .groupingSets(
            [["campaign_id"], ["job_id"], ["period"]], "campaign_id", "job_id", "period"
        )
        .agg(F.min("since").alias("since"), *sum_columns(*TRAFFIC_COLUMNS))
    )

    def build_kpi_struct(period_index: int) -> Column:
        def sum_in_period(name: str) -> Column:
            return total(when(col("period") <= period_index, col(name))).alias(name)

        def count_in_period(entity: str) -> Column:
            return count(when(col("since") <= period_index, col(f"{entity}_id"))).alias(
                f"{entity}_count"
            )

        metric_columns = [
            sum_in_period("event_count"),
            count_in_period("campaign"),
            count_in_period("job"),
            *map(sum_in_period, TRAFFIC_COLUMNS[1:]),
        ]
        return struct(
            lit(period_names[period_index]).alias("period_name"), *metric_columns
        )

    periods_df = grouping_sets_df.agg(
        array(*map(build_kpi_struct, range(len(period_names)))).alias("periods")
    )
    return periods_df.select(inline("periods")).withColumns(
        efficiency_ratios("applies")
    )


def segment_subtotals(events: DataFrame) -> DataFrame:
    """Return a cube of totals by industry, location and device, with flags marking rolled-up dimensions.

    Events are pre-aggregated to one row per job and segment before the grouping sets expand the row count.
    """
    dimension_flags = {
        "industry": "all_industries",
        "location": "all_locations",
        "device": "all_devices",
    }
    job_totals_df = events.groupBy(*dimension_flags, "job_id").agg(*traffic_totals())
    measures = [
        count_distinct("job_id").alias("job_count"),
        *sum_columns(*TRAFFIC_COLUMNS),
    ]
    grouping_sets = [
        subset for size in (1, 2, 3) for subset in combinations(dimension_flags, size)
    ]
    flag_columns = [
        (grouping(dimension) == 1).alias(flag)
        for dimension, flag in dimension_flags.items()
    ]
    subtotals_df = job_totals_df.groupingSets(grouping_sets, *dimension_flags).agg(
        *flag_columns, *measures
    )
    # Unlike a grouping set, a global aggregate returns a row even when there are no events.
    grand_total_df = job_totals_df.agg(
        *[lit(True).alias(flag) for flag in dimension_flags.values()], *measures
    )
    cube_df = subtotals_df.unionByName(grand_total_df, allowMissingColumns=True)
    return cube_df.select(
        *dimension_flags.values(),
        *dimension_flags,
        "event_count",
        "job_count",
        *TRAFFIC_COLUMNS[1:],
    )


def quality_funnel(events: DataFrame) -> DataFrame:
    """Return impressions, clicks and applications by publisher tier and ten-point quality score band."""
    score = col("quality_score")
    score_band = when(
        score.between(0, 100), least(floor(score / 10) * 10, lit(90))
    ).cast("int")
    non_converting_cost = total(when(col("apply_count") == 0, col("cost")))
    rates = {
        "ctr": safe_divide("clicks", "impressions"),
        "apply_rate": safe_divide("applies", "clicks"),
        "cpa": safe_divide("cost", "applies"),
    }
    return (
        events.groupBy("publisher_quality", score_band.alias("score_band"))
        .agg(*traffic_totals(), non_converting_cost.alias("fruitless_cost"))
        .withColumns(rates)
    )
