"""Audit events against the dimension tables: attribute drift, publisher history and idle jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    struct,
    when,
)

from adtally.functions.metrics import all_not_null
from adtally.functions.times import timestamp_ntz_literal, utc_date
from adtally.operators.ordered import (
    lead_value,
    group_sum,
    with_ordered_measures,
    lag_value,
    running_count,
)
from adtally.schemas import JOB_ATTRIBUTES, PUBLISHER_ATTRIBUTES
from adtally.session import materialize


def find_attribute_drift(
    events: DataFrame, publishers: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Find denormalized attributes that differ from the current dimensions. Unmatched ids are ``unlisted``."""
    publisher_drift = _find_dimension_drift(
        events, "publisher", publishers, PUBLISHER_ATTRIBUTES
    )
    return publisher_drift.union(
        _find_dimension_drift(events, "job", jobs, JOB_ATTRIBUTES)
    )


def _find_dimension_drift(
    events: DataFrame,
    dimension: str,
    dimension_df: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    """Find drift for one dimension, aggregating events to distinct attribute combinations per key before the join."""
    join_key = f"{dimension}_id"
    current_attributes = col("listed")
    variants = (
        events.filter(all_not_null(join_key))
        .groupBy(join_key, *attributes)
        .agg(
            count("*").alias("event_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    drifted_attributes = array(
        *[
            when(~col(name).eqNullSafe(current_attributes[name]), name)
            for name in attributes
        ]
    )
    findings = when(current_attributes.isNull(), array(lit("unlisted"))).otherwise(
        drifted_attributes
    )
    return (
        variants.join(
            dimension_df.select(join_key, struct(*attributes).alias("listed")),
            join_key,
            "left",
        )
        .withColumn("attribute", explode(findings))
        .filter(all_not_null("attribute"))
        .groupBy(
            lit(dimension).alias("dimension"),
            col(join_key).alias("member_id"),
            "attribute",
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def build_publisher_versions(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each publisher's name and quality tier from its events.

    The first ordered pass finds the events where a tracked column changes. The second, over only those
    events, numbers the versions and sets each ``valid_to`` to the next version's ``valid_from``.
    """
    tracked_columns = ["publisher_name", "publisher_quality"]
    order_columns = ["ts", "event_id"]
    complete_events = events.filter(
        all_not_null("publisher_id", "ts", *tracked_columns)
    ).select("publisher_id", *order_columns, *tracked_columns)
    ordered_events = with_ordered_measures(
        complete_events,
        ["publisher_id"],
        order_columns,
        before=lag_value(struct(*tracked_columns)),
        position=running_count(),
        last_position=group_sum(lit(1)),
    )
    changes = materialize(
        ordered_events.filter(~col("before").eqNullSafe(struct(*tracked_columns))).drop(
            "before"
        )
    )
    versions = with_ordered_measures(
        changes,
        ["publisher_id"],
        ["position"],
        version_no=running_count(),
        next=lead_value(struct("ts", "position")),
    )
    return versions.select(
        "publisher_id",
        "version_no",
        *tracked_columns,
        col("ts").alias("valid_from"),
        col("next.ts").alias("valid_to"),
        (coalesce("next.position", col("last_position") + 1) - col("position")).alias(
            "event_count"
        ),
    )


def find_idle_jobs(
    jobs: DataFrame,
    events: DataFrame,
    as_of: datetime,
    idle_after: timedelta = timedelta(weeks=2),
) -> DataFrame:
    """Find jobs with no impressions in the ``idle_after`` period before ``as_of``, including jobs never shown."""
    last_shown = col("last_shown")
    last_impressions = (
        events.filter(
            (col("impressions") > 0) & (col("ts") < timestamp_ntz_literal(as_of))
        )
        .groupBy("job_id")
        .agg(F.max("ts").alias("last_shown"))
    )
    return (
        jobs.select("job_id", "campaign_id", "industry")
        .join(last_impressions, "job_id", "left")
        .filter(
            last_shown.isNull()
            | (last_shown < timestamp_ntz_literal(as_of - idle_after))
        )
        .withColumn(
            "idle_days",
            datediff(utc_date(timestamp_ntz_literal(as_of)), utc_date(last_shown)),
        )
    )
