"""Run each batch job against a data directory, using a scratch warehouse, and return the stored output.

Multi-run histories are replayed using ``written_at``: each run sees only the rows written by that time.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, lit, when

from adtally.functions.metrics import efficiency_ratios
from adtally.functions.times import utc_date
from adtally.functions.totals import AMOUNT_COLUMNS, coalesce_zero, total
from adtally.operators.batches import split_by_bounds, filter_written_as_of
from adtally.operators.enrich import enrich
from adtally.operators.joins import null_safe_join
from adtally.operators.payloads import STATUS_ACCEPTED
from adtally.operators.summaries import (
    CAMPAIGN_SUMMARY,
    HOURLY_SUMMARY,
    INDUSTRY_SUMMARY,
    PUBLISHER_SUMMARY,
    SUMMARIES,
    WEEKDAY_SUMMARY,
    SummarySpec,
    union_summaries,
)
from adtally.period import (
    TWO_WEEKS,
    LAST_TWO_WEEKS_START,
    LAST_WEEK_START,
    PERIOD_END,
    WEEK,
)
from adtally.plans import corrections, drills, ingest, raw_log, upserts
from adtally.plans.refresh import RAW_EVENTS_TABLE, backfill, refresh, reset
from adtally.plans.status import collect_output_stats
from adtally.schemas import CAMPAIGN_STATE_SCHEMA, EVENT_COLUMNS
from adtally.session import materialize
from adtally.sources.readers import get_input_source, read_table, read_tracking
from adtally.sources.warehouse import Snapshot, Warehouse


def full_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five summaries after an initial refresh, which has no cursor and so loads every event."""
    result = refresh(
        _create_empty_warehouse(spark), get_input_source(data_dir, "tracking")
    )
    return union_summaries(result.snapshot.read)


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five summaries after three weekly refreshes, each loading the events newer than the cursor."""
    warehouse = _create_empty_warehouse(spark)
    tracking = read_tracking(spark, data_dir)
    for source in (
        filter_written_as_of(tracking, LAST_TWO_WEEKS_START),
        filter_written_as_of(tracking, LAST_WEEK_START),
        tracking,
    ):
        refresh(warehouse, source)
    return union_summaries(warehouse.snapshot().read)


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each output's row count, clicks and cursor after a full load and after a run with no new events."""
    warehouse = _create_empty_warehouse(spark)
    source = get_input_source(data_dir, "tracking")
    return collect_output_stats(
        {stage: refresh(warehouse, source).snapshot for stage in ("loaded", "repeated")}
    )


def incremental_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored totals after each of four refreshes: two fail midway and are retried, and the last is a no-op."""
    warehouse = _create_empty_warehouse(spark)
    tracking = read_tracking(spark, data_dir)
    runs = [
        refresh(warehouse, filter_written_as_of(tracking, LAST_TWO_WEEKS_START)),
        drills.refresh_with_injected_failure(
            warehouse,
            filter_written_as_of(tracking, LAST_WEEK_START),
            drills.FailsAfterRawWrite,
        ),
        drills.refresh_with_injected_failure(
            warehouse, tracking, drills.FailsBeforeCommit
        ),
        refresh(warehouse, tracking),
    ]
    stats_df = collect_output_stats(
        {run_no: run.snapshot for run_no, run in enumerate(runs, 1)}
    )

    def sum_table_stat(table: str, column: str) -> Column:
        return total(when(col("table_name") == table, col(column)))

    return stats_df.groupBy(col("stage").alias("run_no")).agg(
        sum_table_stat(RAW_EVENTS_TABLE, "row_count").alias("raw_rows"),
        sum_table_stat(RAW_EVENTS_TABLE, "clicks").alias("raw_clicks"),
        *[
            sum_table_stat(summary.table, "clicks").alias(f"{summary.label}_clicks")
            for summary in SUMMARIES
        ],
        F.max("last_ts").alias("last_ts"),
    )


def incremental_run_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows appended by each of three refreshes, with source events updated between runs."""
    source_warehouse = Warehouse.scratch(spark)
    warehouse = _create_empty_warehouse(spark)
    writes = read_table(spark, data_dir, "tracking_writes")
    output_columns = [
        "event_id",
        "ts",
        "campaign_id",
        *AMOUNT_COLUMNS,
        "ctr",
        "cpc",
        "cpa",
        "roi",
    ]

    def run_refresh(run_no: int, source: Snapshot) -> DataFrame:
        before = warehouse.snapshot()
        after = refresh(warehouse, ingest.read_current_events(source)).snapshot
        return after.appended_since(before, RAW_EVENTS_TABLE).select(
            lit(run_no).alias("run_no"), *output_columns
        )

    appended_df = run_refresh(
        1, ingest.import_source(source_warehouse, read_tracking(spark, data_dir))
    )
    for run_no, write_batch in enumerate(
        split_by_bounds(writes, "written_at", PERIOD_END + timedelta(days=3)), 2
    ):
        appended_df = appended_df.union(
            run_refresh(run_no, ingest.apply_writes(source_warehouse, write_batch))
        )
    return appended_df


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each output's row count, clicks and cursor after an initial load, a reset and a reload."""
    warehouse = _create_empty_warehouse(spark)
    tracking = read_tracking(spark, data_dir)
    snapshots = {
        "loaded": refresh(
            warehouse, filter_written_as_of(tracking, LAST_TWO_WEEKS_START)
        ).snapshot,
        "reset": reset(warehouse),
        "reloaded": refresh(warehouse, tracking).snapshot,
    }
    return collect_output_stats(snapshots)


def late_row_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's counters after backfilling the late events that two refreshes skipped."""
    warehouse = _create_empty_warehouse(spark)
    tracking = read_tracking(spark, data_dir)
    for batch_df in split_by_bounds(tracking, "written_at", LAST_TWO_WEEKS_START):
        refresh(warehouse, batch_df)
    before = warehouse.snapshot()
    after = backfill(warehouse, tracking).snapshot

    backfill_counts_df = (
        after.appended_since(before, RAW_EVENTS_TABLE).groupBy("campaign_id").count()
    )
    clicks_before_df = before.read(CAMPAIGN_SUMMARY.table).select(
        "campaign_id", col("total_clicks").alias("clicks_before")
    )
    return (
        after.read(CAMPAIGN_SUMMARY.table)
        .join(backfill_counts_df, "campaign_id", "left")
        .join(clicks_before_df, "campaign_id", "left")
        .select(
            "campaign_id",
            coalesce_zero("count").alias("recovered_events"),
            "clicks_before",
            *CAMPAIGN_SUMMARY.additive,
        )
    )


def sink_raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after enriching and appending two batches."""
    warehouse = Warehouse.scratch(spark)
    for _, events in _split_into_two_batches(spark, data_dir):
        raw_log.append_raw(warehouse, events)
    return warehouse.read(RAW_EVENTS_TABLE)


def compact_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per event date before and after compacting a raw table containing every event and write."""
    warehouse = Warehouse.scratch(spark)
    for table in ("tracking", "tracking_writes"):
        raw_log.append_raw(warehouse, read_table(spark, data_dir, table))
    event_date = utc_date("ts").alias("event_date")
    before_df = (
        warehouse.read(RAW_EVENTS_TABLE)
        .groupBy(event_date)
        .agg(count("*").alias("rows_before"))
    )
    compacted_df = raw_log.compact_raw(warehouse).read(RAW_EVENTS_TABLE)
    after_df = compacted_df.groupBy(event_date).agg(
        count("*").alias("rows_after"),
        count_distinct("event_id").alias("event_ids"),
        total("clicks").alias("clicks"),
        total("cost").alias("cost"),
    )
    return null_safe_join(before_df, after_df, ["event_date"])


def raw_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily campaign totals after two retention runs that roll up raw rows older than two weeks."""
    warehouse = Warehouse.scratch(spark)
    for table, as_of in (
        ("tracking", PERIOD_END),
        ("tracking_writes", PERIOD_END + WEEK),
    ):
        raw_log.append_raw(warehouse, read_table(spark, data_dir, table))
        raw_log.expire_raw(warehouse, as_of, TWO_WEEKS.days)
    return raw_log.get_daily_campaign_totals(warehouse.snapshot())


def prepare_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source events built from raw reports, with attributes, cost, quality score, hour and weekday."""
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("ad_reports", "publishers", "job_postings")
    ]
    return ingest.PREPARED_EVENTS.read(
        ingest.prepare_events(Warehouse.scratch(spark), *input_dfs)
    )


def ingest_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every event after applying a write log to the source table."""
    warehouse = Warehouse.scratch(spark)
    ingest.import_source(warehouse, read_tracking(spark, data_dir))
    return ingest.read_current_events(
        ingest.apply_writes(warehouse, read_table(spark, data_dir, "tracking_writes"))
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its status, plus typed event columns for those that conform to the schema."""
    snapshot = ingest.check_messages(
        Warehouse.scratch(spark), read_table(spark, data_dir, "event_messages")
    )
    accepted_df = snapshot.read(ingest.ACCEPTED_MESSAGES_TABLE).withColumn(
        "status", lit(STATUS_ACCEPTED)
    )
    messages = accepted_df.unionByName(
        snapshot.read(ingest.REJECTED_MESSAGES_TABLE), allowMissingColumns=True
    )
    return messages.select("message_id", "status", *EVENT_COLUMNS)


def quarantine_unfit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reporting-table constraint that an event violates: null keys and over-length strings."""
    snapshot = ingest.screen_events(
        Warehouse.scratch(spark), read_tracking(spark, data_dir)
    )
    return snapshot.read(ingest.QUARANTINED_EVENTS_TABLE).select(
        "event_id", inline("problems")
    )


def merge_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job-by-publisher summary after merging two batches, with the second merge's action for each row."""
    warehouse = Warehouse.scratch(spark)
    for batch_id, events in _split_into_two_batches(spark, data_dir):
        upserts.merge_placements(warehouse, batch_id, events)
    return upserts.placements(warehouse)


def merge_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job dimension after updating it from each job's latest write."""
    warehouse = Warehouse.scratch(spark)
    upserts.import_jobs(warehouse, read_table(spark, data_dir, "job_postings"))
    upserts.merge_job_attributes(
        warehouse, "writes", read_table(spark, data_dir, "tracking_writes")
    )
    return warehouse.read(upserts.JOBS_TABLE)


def merge_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign summary after merging a batch of all events, delivered twice, into its initial state."""
    warehouse = Warehouse.scratch(spark)
    upserts.import_summary(
        warehouse, CAMPAIGN_SUMMARY, read_table(spark, data_dir, "campaign_state")
    )
    for _ in range(2):
        upserts.merge_summary(
            warehouse, CAMPAIGN_SUMMARY, "all events", read_tracking(spark, data_dir)
        )
    return warehouse.read(CAMPAIGN_SUMMARY.table)


def merge_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign summary after upserting a backlog with one row per campaign and day into its initial state."""
    warehouse = Warehouse.scratch(spark)
    tracking = read_tracking(spark, data_dir)
    upserts.import_summary(
        warehouse, CAMPAIGN_SUMMARY, read_table(spark, data_dir, "campaign_state")
    )
    enriched_df = tracking.withColumns(
        {**efficiency_ratios(), "day": utc_date("written_at")}
    )
    backlog_df = CAMPAIGN_SUMMARY.aggregate(enriched_df, "day")
    upserts.merge_backlog(
        warehouse, CAMPAIGN_SUMMARY, "backlog", backlog_df, order=["day"]
    )
    merged_df = warehouse.read(CAMPAIGN_SUMMARY.table).join(
        backlog_df.groupBy("campaign_id").count(), "campaign_id", "left"
    )
    return merged_df.select(
        *CAMPAIGN_SUMMARY.schema.names, coalesce_zero("count").alias("incoming_rows")
    )


def merge_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher summary after merging two batches, with one row per ID even for renamed publishers."""
    return _merge_in_two_batches(spark, data_dir, PUBLISHER_SUMMARY)


def merge_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry summary after merging two batches: summed counters and the last batch's average quality."""
    return _merge_in_two_batches(spark, data_dir, INDUSTRY_SUMMARY)


def merge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-of-day summary after merging two batches."""
    return _merge_in_two_batches(spark, data_dir, HOURLY_SUMMARY)


def merge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday summary after merging two batches."""
    return _merge_in_two_batches(spark, data_dir, WEEKDAY_SUMMARY)


def merge_lifetime_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's lifetime averages, maintained incrementally over three batches."""
    warehouse = Warehouse.scratch(spark)
    batches = split_by_bounds(
        read_tracking(spark, data_dir),
        "written_at",
        LAST_TWO_WEEKS_START,
        LAST_WEEK_START,
    )
    for batch_no, events in enumerate(batches, 1):
        upserts.merge_job_lifetimes(warehouse, f"batch {batch_no}", events)
    return upserts.lifetime_averages(warehouse)


def merge_with_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored campaign totals, corrected for updated events without a full rebuild."""
    warehouse = Warehouse.scratch(spark)
    tracking = read_tracking(spark, data_dir)
    corrections.store_campaign_totals(warehouse, tracking)
    corrections.correct_campaign_totals(
        warehouse, "writes", tracking, read_table(spark, data_dir, "tracking_writes")
    )
    return corrections.campaign_totals(warehouse)


def restate_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily publisher totals after restating the dates affected by late and updated events."""
    warehouse = Warehouse.scratch(spark)
    tracking = read_tracking(spark, data_dir)
    corrections.store_daily_totals(warehouse, tracking)
    corrections.restate_days(
        warehouse, "writes", tracking, read_table(spark, data_dir, "tracking_writes")
    )
    return corrections.daily_totals(warehouse)


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return reset(Warehouse.scratch(spark)).warehouse


def _split_into_two_batches(
    spark: SparkSession, data_dir: str
) -> Sequence[tuple[str, DataFrame]]:
    older_df, newer_df = split_by_bounds(
        read_tracking(spark, data_dir), "ts", LAST_TWO_WEEKS_START
    )
    return [("history", older_df), ("last fortnight", newer_df)]


def _merge_in_two_batches(
    spark: SparkSession, data_dir: str, summary: SummarySpec
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    for batch_id, events in _split_into_two_batches(spark, data_dir):
        upserts.merge_summary(warehouse, summary, batch_id, events)
    return warehouse.read(summary.table)
