"""Report queries over the input tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.period import PERIOD_END
from adtally.reports import campaigns, estimates, jobs, overview, publishers
from adtally.sources.readers import read_table, read_tracking
from adtally.sources.warehouse import Warehouse


def kpi_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Compute volumes, spend and pooled efficiency metrics for the last day, week, four weeks and all time."""
    return overview.period_kpis(read_tracking(spark, data_dir), as_of)


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals for every combination of industry, location and device, with all subtotals."""
    return overview.segment_subtotals(read_tracking(spark, data_dir))


def quality_band_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, clicks and applications by publisher tier and quality score band."""
    return overview.quality_funnel(read_tracking(spark, data_dir))


def campaign_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's daily clicks, applications and spend, with trailing seven-day metrics."""
    return campaigns.daily_trend(read_tracking(spark, data_dir))


def campaign_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign state after each daily batch, with its average's drift from the lifetime average."""
    return campaigns.state_history(read_tracking(spark, data_dir))


def top_campaigns_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by applications in each industry."""
    return campaigns.top_campaigns_by_industry(read_tracking(spark, data_dir))


def campaign_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cumulative spend and applications after every event, for budget pacing."""
    return campaigns.running_spend(read_tracking(spark, data_dir))


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns linked by reassigned jobs, so that a relaunch is reported with its original."""
    return campaigns.group_linked_campaigns(
        read_tracking(spark, data_dir), read_table(spark, data_dir, "job_postings")
    )


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each publisher's traffic by weekday and hour, for ad scheduling."""
    return publishers.weekly_heatmap(read_tracking(spark, data_dir))


def publisher_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by weekly applications, with the week-over-week change."""
    return publishers.weekly_ranking(read_tracking(spark, data_dir))


def publisher_cpa_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's exact cost-per-application percentiles, to show the skew that averages hide."""
    return publishers.cpa_percentiles(read_tracking(spark, data_dir))


def publisher_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of publishers on their shared jobs."""
    return publishers.pairwise_overlap(read_tracking(spark, data_dir))


def publisher_ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a publisher's click-through rate is far above or below its rolling baseline."""
    return publishers.ctr_anomalies(read_tracking(spark, data_dir))


def bid_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress click-through rate on bid for each publisher."""
    return publishers.bid_regression(read_tracking(spark, data_dir))


def best_publisher_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publishers with the lowest and second-lowest cost per application for each job."""
    return jobs.cheapest_publishers(
        read_tracking(spark, data_dir), read_table(spark, data_dir, "publishers")
    )


def job_cpa_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each job's cost per application against the other jobs in its industry."""
    return jobs.benchmark_cpa(
        read_tracking(spark, data_dir), read_table(spark, data_dir, "job_postings")
    )


def job_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of spend and applications across jobs."""
    return jobs.spend_concentration(read_tracking(spark, data_dir))


def job_time_to_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and cost for each job to reach its first fifty applications."""
    return jobs.time_to_applications(read_tracking(spark, data_dir))


def job_cohort_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ad performance decay by job start-week cohort and job age."""
    return jobs.cohort_decay(read_tracking(spark, data_dir))


def approx_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's distinct job count, per week and overall."""
    warehouse = Warehouse.scratch(spark)
    estimates.update_job_sketches(
        warehouse, "all events", read_tracking(spark, data_dir)
    )
    return estimates.active_jobs(warehouse)


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's event arrival lag, to help choose a refresh interval and a grace period."""
    return estimates.arrival_lag(read_tracking(spark, data_dir))


def approx_heavy_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the job and publisher pairs that account for at least 0.1% of all clicks."""
    return estimates.heavy_hitter_placements(read_tracking(spark, data_dir))
