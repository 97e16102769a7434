"""Publisher reports: traffic patterns, cost and performance comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    date_sub,
    desc,
    floor,
    get,
    lag,
    rank,
    size,
    sort_array,
    sqrt,
    unix_date,
    var_pop,
    when,
)

from adtally.functions.metrics import (
    all_not_null,
    finite_or_null,
    has_plausible_clicks,
    safe_divide,
)
from adtally.functions.times import utc_date, week_start
from adtally.functions.totals import (
    COST_PART_COLUMNS,
    cost_from_parts,
    split_cost,
    traffic_totals,
)
from adtally.operators.cooccurrence import compute_cooccurrence_totals
from adtally.operators.grids import fill_missing_hours
from adtally.operators.ordered import group_sum, with_ordered_measures, running_sum
from adtally.session import materialize


def weekly_heatmap(events: DataFrame) -> DataFrame:
    """Build a dense weekday-by-hour traffic grid per publisher, using the sender-reported weekday and hour."""
    weekday = col("day_of_week")
    hour = col("hour")
    slot = col("slot")
    measures = ("event_count", "impressions", "clicks", "applies")
    hourly_totals = (
        events.filter(
            all_not_null("publisher_id") & weekday.between(1, 7) & hour.between(0, 23)
        )
        .groupBy("publisher_id", ((weekday - 1) * 24 + hour).alias("slot"))
        .agg(*traffic_totals(*measures))
    )
    return fill_missing_hours(hourly_totals, "publisher_id").select(
        "publisher_id",
        (floor(slot / 24) + 1).cast("int").alias("day_of_week"),
        (slot % 24).alias("hour"),
        *measures,
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide(
            "clicks", F.sum("clicks").over(Window.partitionBy("publisher_id"))
        ).alias("click_share"),
    )


def weekly_ranking(events: DataFrame) -> DataFrame:
    """Rank publishers by weekly applications, with week-over-week growth and the previous week's rank."""
    rank_window = Window.partitionBy("week_start").orderBy(desc("applies"))
    publisher_window = Window.partitionBy("publisher_id").orderBy("week_start")

    def lag_one_week(name: str) -> Column:
        is_consecutive_week = lag("week_start").over(publisher_window) == date_sub(
            "week_start", 7
        )
        return when(is_consecutive_week, lag(name).over(publisher_window))

    return (
        events.filter(all_not_null("publisher_id", "ts"))
        .groupBy("publisher_id", week_start("ts").alias("week_start"))
        .agg(*traffic_totals("applies", "cost"))
        .withColumn("week_rank", rank().over(rank_window))
        .withColumns(
            {
                "previous_applies": lag_one_week("applies"),
                "previous_rank": lag_one_week("week_rank"),
            }
        )
        .withColumn(
            "growth",
            safe_divide(
                col("applies") - col("previous_applies"), "previous_applies", None
            ),
        )
    )


def cpa_percentiles(
    events: DataFrame, percents: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of each publisher's cost per application.

    Spark's exact percentile holds a group's values in one task's memory. To avoid that, this builds a
    histogram of the distinct values and finds each rank from the cumulative count.
    """
    valid_events = events.filter(
        all_not_null("publisher_id")
        & (col("apply_count") > 0)
        & (finite_or_null("cost") >= 0)
    )
    histogram = materialize(
        valid_events.groupBy(
            "publisher_id", safe_divide("cost", "apply_count").alias("cpa")
        ).count()
    )
    cumulative_counts = with_ordered_measures(
        histogram,
        ["publisher_id"],
        ["cpa"],
        up_to_here=running_sum("count"),
        overall=group_sum("count"),
    )

    def percentile(percent: int) -> Column:
        is_rank_reached = col("up_to_here") * 100 >= col("overall") * percent
        return F.min(when(is_rank_reached, col("cpa"))).alias(f"cpa_p{percent}")

    return cumulative_counts.groupBy("publisher_id").agg(
        F.sum("count").alias("event_count"),
        *map(percentile, percents),
        F.max("cpa").alias("cpa_max"),
    )


def pairwise_overlap(events: DataFrame) -> DataFrame:
    """Count the jobs shared by each publisher pair, with each side's applications and cost on those jobs."""
    placements = (
        events.filter(all_not_null("job_id", "publisher_id"))
        .groupBy("job_id", "publisher_id")
        .agg(*traffic_totals("applies", "cost"))
        .withColumns(split_cost())
    )
    matrix = materialize(
        compute_cooccurrence_totals(
            placements, "job_id", "publisher_id", ["applies", *COST_PART_COLUMNS]
        )
    )
    pairs = matrix.filter(col("a") < col("b"))
    metric_columns = []
    for side in "ab":
        job_counts = matrix.filter(col("a") == col("b")).select(
            side, col("shared").alias(f"jobs_{side}")
        )
        pairs = pairs.join(job_counts, side)
        metric_columns += [
            col(f"applies_{side}").cast("bigint"),
            cost_from_parts(f"_{side}").alias(f"cost_{side}"),
        ]
    return pairs.select(
        col("a").alias("publisher_a"),
        col("b").alias("publisher_b"),
        col("shared").alias("shared_jobs"),
        safe_divide("shared", col("jobs_a") + col("jobs_b") - col("shared")).alias(
            "jaccard"
        ),
        *metric_columns,
    )


def ctr_anomalies(
    events: DataFrame, lookback_days: int = 14, min_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Compare each publisher's daily click-through rate with the median of its preceding days."""
    is_valid = (
        all_not_null("publisher_id", "ts")
        & (col("impressions") > 0)
        & (col("clicks") >= 0)
    )
    lookback_window = (
        Window.partitionBy("publisher_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    ctr = col("ctr")
    baseline = col("baseline_ctr")
    baseline_days = col("baseline_days")
    median_low, median_high = (
        get("recent", floor(n / 2).cast("int"))
        for n in (baseline_days - 1, baseline_days)
    )
    verdict = (
        when(baseline.isNull(), "unknown")
        .when(ctr > baseline * factor, "high")
        .when(ctr < baseline / factor, "low")
        .otherwise("normal")
    )
    return (
        events.filter(is_valid)
        .groupBy("publisher_id", utc_date("ts").alias("event_date"))
        .agg(*traffic_totals("impressions", "clicks"))
        .withColumn("ctr", safe_divide("clicks", "impressions"))
        .withColumn("recent", sort_array(collect_list("ctr").over(lookback_window)))
        .withColumn("baseline_days", size("recent"))
        .withColumn(
            "baseline_ctr",
            when(baseline_days >= min_days, (median_low + median_high) / 2),
        )
        .withColumn("verdict", verdict)
        .drop("recent")
    )


def bid_regression(events: DataFrame) -> DataFrame:
    """Fit a least-squares regression of click-through rate on bid per publisher, and compute the correlation."""
    is_valid = all_not_null("publisher_id") & (col("bid") > 0) & has_plausible_clicks()
    moments = (
        events.filter(is_valid)
        .withColumn("ctr", safe_divide("clicks", "impressions"))
        .groupBy("publisher_id")
        .agg(
            count("*").alias("event_count"),
            covar_pop("bid", "ctr").alias("covariance"),
            *[avg(name).alias(f"avg_{name}") for name in ("bid", "ctr")],
            # Use null for a constant column: floating-point error could give it a tiny nonzero variance.
            *[
                when(F.min(name) < F.max(name), var_pop(name)).alias(f"var_{name}")
                for name in ("bid", "ctr")
            ],
        )
    )
    covariance = when(col("var_ctr").isNull(), 0.0).otherwise(col("covariance"))
    slope = safe_divide(covariance, "var_bid", None)
    return moments.select(
        "publisher_id",
        "event_count",
        "avg_bid",
        "avg_ctr",
        slope.alias("slope"),
        (col("avg_ctr") - slope * col("avg_bid")).alias("intercept"),
        safe_divide(covariance, sqrt(col("var_bid") * col("var_ctr")), None).alias(
            "correlation"
        ),
    )
