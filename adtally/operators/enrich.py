"""Convert raw reports to events, and enrich events with derived metrics."""

from pyspark.sql import DataFrame

from adtally.functions.metrics import click_spend, efficiency_ratios, quality_score
from adtally.functions.times import time_buckets
from adtally.schemas import EVENT_COLUMNS, JOB_ATTRIBUTES, PUBLISHER_ATTRIBUTES


def enrich(events: DataFrame) -> DataFrame:
    """Return the 19 event columns followed by ``ctr``, ``cpc``, ``cpa`` and ``roi``."""
    return events.select(*EVENT_COLUMNS).withColumns(efficiency_ratios())


def with_publisher_attributes(facts: DataFrame, publishers: DataFrame) -> DataFrame:
    """Add the publisher's name and tiers; they are null for a null or unmatched id."""
    return facts.join(
        publishers.select("publisher_id", *PUBLISHER_ATTRIBUTES), "publisher_id", "left"
    )


def with_job_attributes(facts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the job's campaign, industry and location; they are null for a null or unmatched id.

    The job table is unbounded in size, so there is no broadcast hint. Spark broadcasts it while its files
    are under the broadcast threshold; beyond that, adaptive query execution splits skewed partitions.
    """
    return facts.join(jobs.select("job_id", *JOB_ATTRIBUTES), "job_id", "left")


def reports_to_events(
    reports: DataFrame, publishers: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Convert raw reports to events: drop exact duplicates, join dimension attributes and add derived columns."""
    with_publishers = with_publisher_attributes(reports.distinct(), publishers)
    derived_columns = {
        "cost": click_spend(),
        "quality_score": quality_score("publisher_quality", "quality_offset"),
        **time_buckets(),
    }
    return (
        with_job_attributes(with_publishers, jobs)
        .withColumns(derived_columns)
        .select(*EVENT_COLUMNS)
    )
