"""Standalone queries that run each event preparation and aggregation step against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.metrics import click_spend, quality_score
from adtally.functions.times import time_buckets
from adtally.operators import summaries
from adtally.operators.batches import compute_batch_stats
from adtally.operators.enrich import (
    enrich,
    with_job_attributes,
    with_publisher_attributes,
)
from adtally.sources.readers import read_table, read_tracking


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its four efficiency ratios."""
    return enrich(read_tracking(spark, data_dir))


def metric_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's click-through rate."""
    return enrich_events(spark, data_dir).select(
        "event_id", "clicks", "impressions", "ctr"
    )


def metric_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's cost per click."""
    return enrich_events(spark, data_dir).select("event_id", "cost", "clicks", "cpc")


def metric_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's cost per application."""
    return enrich_events(spark, data_dir).select(
        "event_id", "cost", "apply_count", "cpa"
    )


def metric_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's applications per unit of cost."""
    return enrich_events(spark, data_dir).select(
        "event_id", "apply_count", "cost", "roi"
    )


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volumes and average efficiency ratios by campaign."""
    return summaries.CAMPAIGN_SUMMARY.aggregate(enrich_events(spark, data_dir))


def publisher_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volumes, average quality and average efficiency ratios by publisher ID and name."""
    return summaries.PUBLISHER_SUMMARY.aggregate(enrich_events(spark, data_dir))


def industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, applications and average quality by industry."""
    return summaries.INDUSTRY_SUMMARY.aggregate(read_tracking(spark, data_dir))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by the sender-reported hour of day, across all dates."""
    return summaries.HOURLY_SUMMARY.aggregate(read_tracking(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks and applications by the sender-reported weekday, across all weeks."""
    return summaries.WEEKDAY_SUMMARY.aggregate(read_tracking(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and the latest event timestamp, which a refresh would save as its cursor."""
    return compute_batch_stats(read_tracking(spark, data_dir))


def join_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to its publisher's current name and tiers."""
    reports = _read_deduplicated_reports(spark, data_dir, "publisher_id")
    return with_publisher_attributes(reports, read_table(spark, data_dir, "publishers"))


def join_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to its job's current campaign, industry and location."""
    return with_job_attributes(
        _read_deduplicated_reports(spark, data_dir, "job_id"),
        read_table(spark, data_dir, "job_postings"),
    )


def derive_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's pay-per-click spend."""
    return _read_deduplicated_reports(spark, data_dir, "clicks", "bid").withColumn(
        "cost", click_spend()
    )


def derive_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's UTC hour and ISO weekday."""
    return _read_deduplicated_reports(spark, data_dir, "ts").withColumns(time_buckets())


def derive_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's quality score from its publisher's tier and its own quality offset."""
    reports = _read_deduplicated_reports(
        spark, data_dir, "publisher_id", "quality_offset"
    )
    input_columns = ["publisher_quality", "quality_offset"]
    joined_df = with_publisher_attributes(
        reports, read_table(spark, data_dir, "publishers")
    )
    return joined_df.select(
        "event_id", *input_columns, quality_score(*input_columns).alias("quality_score")
    )


def _read_deduplicated_reports(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``event_id`` and ``columns`` from the raw ad reports, deduplicated by ``event_id``."""
    return (
        read_table(spark, data_dir, "ad_reports")
        .select("event_id", *columns)
        .dropDuplicates(["event_id"])
    )
