"""Job reports: cost benchmarks, publisher rankings and performance over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from adtally.functions.metrics import all_not_null, finite_or_null, safe_divide
from adtally.functions.times import seconds_between, week_start
from adtally.functions.totals import sum_columns, total, traffic_totals
from adtally.operators.joins import null_safe_join
from adtally.operators.ordered import (
    group_sum,
    with_ordered_measures,
    running_count,
    running_sum,
)
from adtally.session import materialize


def cheapest_publishers(events: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return the publisher with the lowest cost per application for each job, along with the runner-up."""
    rank_window = Window.partitionBy("job_id").orderBy(
        "cpa", desc("applies"), "publisher_id"
    )
    rank_columns = {
        "place": row_number().over(rank_window),
        "runner_up_id": lead("publisher_id").over(rank_window),
        "runner_up_cpa": lead("cpa").over(rank_window),
        "candidates": count("*").over(
            rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    cheapest_df = (
        _with_cpa(_paid_totals(events, "job_id", "publisher_id"))
        .withColumns(rank_columns)
        .filter(col("place") == 1)
    )
    joined_df = cheapest_df.join(publishers, "publisher_id", "left")
    return joined_df.select(
        "job_id",
        "publisher_id",
        "publisher_name",
        "applies",
        "cost",
        "cpa",
        *rank_columns,
    ).drop("place")


def benchmark_cpa(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compare each job's cost per application with that of the other jobs in its industry."""
    job_industries_df = jobs.filter(all_not_null("industry")).select(
        "job_id", "industry"
    )
    job_cpa_df = materialize(
        job_industries_df.join(_with_cpa(_paid_totals(events, "job_id")), "job_id")
    )
    cpa_ranks_df = (
        with_ordered_measures(
            job_cpa_df, ["industry"], ["cpa", "job_id"], position=running_count()
        )
        .groupBy("industry", "cpa")
        .agg((F.min("position") - 1).alias("cheaper"))
    )
    joined_df = null_safe_join(
        null_safe_join(job_cpa_df, cpa_ranks_df, ["industry", "cpa"]),
        _industry_totals(job_cpa_df),
        ["industry"],
    )
    peer_count = col("all_jobs") - 1
    peer_applies = col("all_applies") - col("applies")
    is_max_cost_job = col("job_id") == col("dearest_job")
    peer_cost = when(is_max_cost_job, col("cost_of_others")).otherwise(
        col("all_cost") - col("cost")
    )
    return joined_df.select(
        *job_cpa_df.columns,
        peer_count.alias("peer_count"),
        safe_divide(peer_cost, peer_applies, None).alias("peer_cpa"),
        safe_divide("cheaper", peer_count, None).alias("cheaper_share"),
    )


def _industry_totals(job_cpa_df: DataFrame) -> DataFrame:
    """Return totals per industry, with a separate cost sum that excludes the highest-cost job.

    Subtracting a dominant cost from the total would leave only rounding error (catastrophic cancellation).
    """
    max_cost_jobs_df = job_cpa_df.groupBy("industry").agg(
        F.max(struct("cost", "job_id"))["job_id"].alias("dearest_job")
    )
    return (
        null_safe_join(job_cpa_df, max_cost_jobs_df, ["industry"])
        .groupBy("industry", "dearest_job")
        .agg(
            count("*").alias("all_jobs"),
            F.sum("applies").alias("all_applies"),
            F.sum("cost").alias("all_cost"),
            F.sum(when(col("job_id") != col("dearest_job"), col("cost"))).alias(
                "cost_of_others"
            ),
        )
    )


def spend_concentration(events: DataFrame) -> DataFrame:
    """Rank jobs by descending spend, with cumulative shares of total cost and applications."""
    ranked_df = with_ordered_measures(
        materialize(_paid_totals(events, "job_id")).withColumn("saving", -col("cost")),
        [],
        ["saving", "job_id"],
        spend_rank=running_count(),
        cost_so_far=running_sum("cost"),
        applies_so_far=running_sum("applies"),
        all_cost=group_sum("cost"),
        all_applies=group_sum("applies"),
    )
    return ranked_df.select(
        "job_id",
        "cost",
        "applies",
        "spend_rank",
        safe_divide("cost_so_far", "all_cost").alias("cumulative_cost_share"),
        safe_divide("applies_so_far", "all_applies").alias("cumulative_apply_share"),
    )


def time_to_applications(events: DataFrame, target: int = 50) -> DataFrame:
    """Return the time and cost each job needed for its cumulative applications to first reach ``target``."""
    running_totals_df = with_ordered_measures(
        events.filter(all_not_null("job_id", "ts")).select(
            "job_id", "ts", "event_id", "apply_count", "cost"
        ),
        ["job_id"],
        ["ts", "event_id"],
        position=running_count(),
        applies_so_far=running_sum("apply_count"),
        cost_so_far=running_sum("cost"),
    )
    position_if_reached = when(col("applies_so_far") >= target, col("position"))
    return (
        running_totals_df.groupBy("job_id")
        .agg(
            F.min("ts").alias("first_ts"),
            total("apply_count").alias("total_applies"),
            min_by("ts", position_if_reached).alias("reached_ts"),
            F.min(position_if_reached).alias("events_needed"),
            min_by("cost_so_far", position_if_reached).alias("cost_needed"),
        )
        .withColumn("hours_needed", seconds_between("first_ts", "reached_ts") / 3600)
    )


def cohort_decay(events: DataFrame) -> DataFrame:
    """Return job activity and application rate by cohort (first active week) and age in weeks."""
    job_weeks_df = (
        events.filter(all_not_null("job_id", "ts"))
        .groupBy("job_id", week_start("ts").alias("week"))
        .agg(*traffic_totals("clicks", "applies"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("job_id")))
    )
    age_weeks = (datediff("week", "cohort_week") / 7).cast("int")
    # Every job is active in its first week, so the maximum active job count equals the cohort size.
    cohort_size = F.max("active_jobs").over(Window.partitionBy("cohort_week"))
    return (
        job_weeks_df.groupBy("cohort_week", age_weeks.alias("age_weeks"))
        .agg(count("*").alias("active_jobs"), *sum_columns("clicks", "applies"))
        .withColumn("cohort_jobs", cohort_size)
        .select(
            "cohort_week",
            "age_weeks",
            "cohort_jobs",
            "active_jobs",
            safe_divide("active_jobs", "cohort_jobs").alias("active_share"),
            "clicks",
            "applies",
            safe_divide("applies", "clicks").alias("apply_rate"),
        )
    )


def _paid_totals(events: DataFrame, *keys: str) -> DataFrame:
    """Sum applications and cost by ``keys``, keeping groups with positive cost. NaN and infinite costs are ignored."""
    return (
        events.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            total("apply_count").alias("applies"),
            total(finite_or_null("cost")).alias("cost"),
        )
        .filter(col("cost") > 0)
    )


def _with_cpa(totals_df: DataFrame) -> DataFrame:
    return totals_df.filter(col("applies") > 0).withColumn(
        "cpa", safe_divide("cost", "applies")
    )
