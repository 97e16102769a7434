"""Campaign reports: trends, rankings and groups of linked campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number

from adtally.functions.metrics import all_not_null, efficiency_ratios, safe_divide
from adtally.functions.times import utc_date
from adtally.functions.totals import sum_columns, total, traffic_totals
from adtally.operators.components import connected_components
from adtally.operators.grids import fill_missing_dates
from adtally.operators.joins import null_safe_join
from adtally.operators.ordered import with_ordered_measures, running_count, running_sum
from adtally.operators.summaries import CAMPAIGN_SUMMARY
from adtally.session import materialize


def daily_trend(events: DataFrame) -> DataFrame:
    """Return each campaign's daily metrics from its first date to its last, with rolling seven-day sums."""
    measures = ("clicks", "applies", "cost")
    daily_df = (
        events.filter(all_not_null("campaign_id", "ts"))
        .groupBy("campaign_id", utc_date("ts").alias("event_date"))
        .agg(*traffic_totals(*measures))
    )
    rolling_7d_window = (
        Window.partitionBy("campaign_id").orderBy("event_date").rowsBetween(-6, 0)
    )
    return (
        fill_missing_dates(daily_df, "campaign_id", "event_date")
        .withColumns(
            {f"{name}_7d": F.sum(name).over(rolling_7d_window) for name in measures}
        )
        .withColumn("cpa_7d", safe_divide("cost_7d", "applies_7d"))
    )


def state_history(events: DataFrame) -> DataFrame:
    """Reconstruct the campaign summary as of each daily batch, with both batch and lifetime average CTR."""
    ctr = efficiency_ratios()["ctr"]
    batches_df = (
        events.filter(all_not_null("campaign_id"))
        .groupBy("campaign_id", utc_date("written_at").alias("batch_date"))
        .agg(
            count("*").alias("batch_events"),
            *[
                F.sum(source_column).alias(name)
                for source_column, name in CAMPAIGN_SUMMARY.counters.items()
            ],
            F.sum(ctr).alias("ctr_sum"),
            count(ctr).alias("ctr_count"),
        )
    )
    cumulative_window = (
        Window.partitionBy("campaign_id")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return batches_df.select(
        "campaign_id",
        "batch_date",
        "batch_events",
        *[
            F.sum(name).over(cumulative_window).alias(name)
            for name in CAMPAIGN_SUMMARY.additive
        ],
        safe_divide("ctr_sum", "ctr_count", None).alias("batch_avg_ctr"),
        safe_divide(
            F.sum("ctr_sum").over(cumulative_window),
            F.sum("ctr_count").over(cumulative_window),
            None,
        ).alias("lifetime_avg_ctr"),
    )


def top_campaigns_by_industry(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` campaigns by applications in each industry, with their cost and application share.

    Spark applies the rank limit in each task before the shuffle, so a large industry does not cause skew.
    """
    valid_df = events.filter(all_not_null("industry", "campaign_id"))
    rank = row_number().over(
        Window.partitionBy("industry").orderBy(desc("applies"), "campaign_id")
    )
    top_campaigns_df = (
        valid_df.groupBy("industry", "campaign_id")
        .agg(*traffic_totals("applies", "cost"))
        .withColumn("place", rank)
        .filter(col("place") <= top_n)
    )
    industry_totals_df = valid_df.groupBy("industry").agg(
        total("apply_count").alias("industry_applies")
    )
    return top_campaigns_df.join(industry_totals_df, "industry").select(
        "industry",
        "place",
        "campaign_id",
        "applies",
        "cost",
        safe_divide("cost", "applies").alias("cpa"),
        safe_divide("applies", "industry_applies").alias("apply_share"),
    )


def running_spend(events: DataFrame) -> DataFrame:
    """Return each campaign's cumulative spend, applications and cost per application after every event."""
    valid_df = events.filter(all_not_null("campaign_id", "ts"))
    running_totals_df = with_ordered_measures(
        valid_df.select("event_id", "campaign_id", "ts", "cost", "apply_count"),
        ["campaign_id"],
        ["ts", "event_id"],
        event_no=running_count(),
        running_cost=running_sum("cost"),
        running_applies=running_sum("apply_count"),
    )
    return running_totals_df.drop("cost", "apply_count").withColumn(
        "running_cpa", safe_divide("running_cost", "running_applies")
    )


def group_linked_campaigns(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Group campaigns that share jobs, directly or transitively, into connected components.

    Each job adds an edge from each of its campaigns to its minimum campaign ID, which avoids generating all pairs.
    """
    combined_df = events.select(
        "job_id", "campaign_id", "apply_count", "cost"
    ).unionByName(jobs.select("job_id", "campaign_id"), allowMissingColumns=True)
    job_campaigns_df = materialize(
        combined_df.filter(all_not_null("campaign_id"))
        .groupBy("job_id", "campaign_id")
        .agg(*traffic_totals("applies", "cost"))
    )
    shared_jobs_df = (
        job_campaigns_df.filter(all_not_null("job_id"))
        .groupBy("job_id")
        .agg(
            F.min("campaign_id").alias("least_campaign"), count("*").alias("campaigns")
        )
        .filter(col("campaigns") > 1)
    )
    components_df = connected_components(
        null_safe_join(job_campaigns_df, shared_jobs_df, ["job_id"]).select(
            "campaign_id", "least_campaign"
        )
    )

    campaigns_df = (
        job_campaigns_df.groupBy("campaign_id")
        .agg(*sum_columns("applies", "cost"))
        .join(
            components_df.withColumnRenamed("node", "campaign_id"),
            "campaign_id",
            "left",
        )
        .withColumn("family_id", coalesce("root", "campaign_id"))
    )
    component_totals_df = campaigns_df.groupBy("family_id").agg(
        count("*").alias("family_size"),
        total("applies").alias("family_applies"),
        total("cost").alias("family_cost"),
    )
    return null_safe_join(
        campaigns_df.select("campaign_id", "family_id"),
        component_totals_df,
        ["family_id"],
    )
