"""Standalone operations on the append-only raw table: append, deduplicate, and roll up expired rows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit

from adtally.functions.times import timestamp_ntz_literal, parse_utc, utc_date
from adtally.functions.totals import TRAFFIC_COLUMNS, sum_columns, traffic_totals
from adtally.operators.enrich import enrich
from adtally.operators.merge import merge_totals
from adtally.plans.refresh import (
    EXPIRED_TOTALS_SCHEMA,
    EXPIRED_TOTALS_TABLE,
    RAW_EVENTS_TABLE,
)
from adtally.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA
from adtally.session import run_concurrently
from adtally.sources.warehouse import Snapshot, Warehouse


def append_raw(warehouse: Warehouse, events: DataFrame) -> Snapshot:
    """Enrich the events and append them to the raw table without deduplication."""
    transaction = warehouse.begin()
    transaction.append(RAW_EVENTS_TABLE, enrich(events))
    return transaction.commit()


def compact_raw(warehouse: Warehouse) -> Snapshot:
    """Remove exact duplicate rows and partition the raw table by event date.

    Different versions of an event are all retained. Only partitions with new rows since the last compaction
    are rewritten. The ratios are derived from the event columns, so they are recomputed rather than shuffled.
    """
    transaction = warehouse.begin()
    base_snapshot = transaction.base
    event_date = utc_date("ts")
    appended_df = base_snapshot.scan(
        base_snapshot.undated_folders(RAW_EVENTS_TABLE), RAW_EVENT_SCHEMA
    )
    affected_dates = {
        None,
        *(day for (day,) in appended_df.select(event_date).distinct().collect()),
    }
    deduplicated_df = (
        base_snapshot.read(RAW_EVENTS_TABLE, dates=affected_dates)
        .select(*EVENT_COLUMNS)
        .distinct()
    )
    transaction.replace_dates(
        RAW_EVENTS_TABLE, enrich(deduplicated_df), event_date, affected_dates
    )
    return transaction.commit()


def expire_raw(warehouse: Warehouse, as_of: datetime, keep_days: int) -> Snapshot:
    """Replace raw rows more than ``keep_days`` older than ``as_of`` with daily totals per campaign.

    Both tables are updated in one commit, so each row is always counted in exactly one of them. Rows with a
    null timestamp never expire. Retained rows are partitioned by date, so later runs read only newly appended
    rows and the partitions being expired.
    """
    transaction = warehouse.begin()
    base_snapshot = transaction.base
    event_date = utc_date("ts")
    cutoff = parse_utc((as_of - timedelta(days=keep_days)).isoformat())
    is_expired = coalesce(col("ts") < timestamp_ntz_literal(cutoff), lit(False))
    candidates_df = base_snapshot.read(
        RAW_EVENTS_TABLE,
        RAW_EVENT_SCHEMA,
        dates=[
            day for day in base_snapshot.dates(RAW_EVENTS_TABLE) if day <= cutoff.date()
        ],
    )
    has_expired_by_date = dict(
        candidates_df.groupBy(event_date).agg(bool_or(is_expired)).collect()
    )
    expiring_dates = [
        day for day, has_expired_rows in has_expired_by_date.items() if has_expired_rows
    ]
    if not expiring_dates:
        return base_snapshot

    raw_df = base_snapshot.read(RAW_EVENTS_TABLE, dates=has_expired_by_date)
    new_totals_df = (
        raw_df.filter(is_expired)
        .groupBy(event_date.alias("event_date"), "campaign_id")
        .agg(*traffic_totals())
    )
    stored_totals_df = base_snapshot.read(
        EXPIRED_TOTALS_TABLE, EXPIRED_TOTALS_SCHEMA, dates=expiring_dates
    )
    merged_totals_df = merge_totals(
        stored_totals_df, new_totals_df, ["event_date", "campaign_id"]
    )
    steps = [
        lambda: transaction.replace_dates(
            EXPIRED_TOTALS_TABLE, merged_totals_df, col("event_date"), expiring_dates
        ),
        lambda: transaction.replace_dates(
            RAW_EVENTS_TABLE,
            raw_df.filter(~is_expired),
            event_date,
            {None, *has_expired_by_date},
        ),
    ]
    run_concurrently(warehouse.spark, steps)
    previous_cutoff = transaction.progress.get(EXPIRED_TOTALS_TABLE, {}).get(
        "before", ""
    )
    transaction.progress[EXPIRED_TOTALS_TABLE] = {
        "before": max(previous_cutoff, cutoff.isoformat())
    }
    return transaction.commit()


def get_daily_campaign_totals(snapshot: Snapshot) -> DataFrame:
    """Return daily totals per campaign across expired and raw rows, with a row count for each source."""
    daily_groups = snapshot.read(RAW_EVENTS_TABLE, RAW_EVENT_SCHEMA).groupBy(
        utc_date("ts").alias("event_date"), "campaign_id"
    )
    raw_totals_df = daily_groups.agg(*traffic_totals()).withColumnRenamed(
        "event_count", "raw_rows"
    )
    expired_totals_df = snapshot.read(
        EXPIRED_TOTALS_TABLE, EXPIRED_TOTALS_SCHEMA
    ).withColumnRenamed("event_count", "expired_rows")
    combined_df = expired_totals_df.unionByName(raw_totals_df, allowMissingColumns=True)
    return combined_df.groupBy("event_date", "campaign_id").agg(
        *sum_columns("expired_rows", "raw_rows", *TRAFFIC_COLUMNS[1:])
    )
