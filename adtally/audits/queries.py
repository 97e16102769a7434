"""Audit queries over the input tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.audits import counters, dimensions, source
from adtally.period import PERIOD_END
from adtally.sources.readers import read_table, read_tracking


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source events that violate each data quality rule."""
    return source.count_rule_violations(
        read_tracking(spark, data_dir), read_table(spark, data_dir, "publishers")
    )


def double_sent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events that were resent under a new id, and so are counted and billed twice."""
    return source.find_duplicate_events(read_tracking(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ from their most common spelling only in case, surrounding whitespace or Unicode form."""
    return source.find_spelling_variants(read_tracking(spark, data_dir))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per publisher, the late-arriving events and spend that hourly cursor-based refreshes would miss."""
    return counters.count_missed_late_events(read_tracking(spark, data_dir))


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and spend that refreshes would still miss for each lookback window."""
    return counters.count_missed_events_by_lookback(read_tracking(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's cumulative counters with the current state of the source."""
    writes = read_table(spark, data_dir, "tracking_writes")
    return counters.reconcile_campaigns(read_tracking(spark, data_dir), writes)


def counter_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns whose impressions overflow a 32-bit column, and the first event at which they do."""
    opening_totals = read_table(spark, data_dir, "campaign_state")
    return counters.find_counter_overflows(
        read_tracking(spark, data_dir), opening_totals
    )


def dimension_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalized event attributes that differ from the current publisher and job dimensions."""
    dimension_dfs = [
        read_table(spark, data_dir, name) for name in ("publishers", "job_postings")
    ]
    return dimensions.find_attribute_drift(
        read_tracking(spark, data_dir), *dimension_dfs
    )


def publisher_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each publisher's name and quality tier."""
    return dimensions.build_publisher_versions(read_tracking(spark, data_dir))


def idle_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Find current jobs with no impressions in the last two weeks, including jobs never shown."""
    jobs = read_table(spark, data_dir, "job_postings")
    return dimensions.find_idle_jobs(jobs, read_tracking(spark, data_dir), as_of)
