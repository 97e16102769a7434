"""Incremental refresh: load new events into the raw table and the five summaries, then advance the cursor."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, inline, lit
from pyspark.sql.types import ArrayType, DateType

from adtally.functions.times import timestamp_ntz_literal, parse_utc, in_time_range
from adtally.operators.batches import filter_after_cursor, get_time_range
from adtally.operators.conform import conform_to_schema
from adtally.operators.enrich import enrich
from adtally.operators.merge import KEEP, merge_keyed
from adtally.operators.summaries import (
    SUMMARIES,
    NULL_KEY_GROUP_SCHEMA,
    SummarySpec,
    null_key_totals,
)
from adtally.schemas import (
    BIGINT,
    EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    TRAFFIC_TOTALS_SCHEMA,
    build_schema,
)
from adtally.session import materialize, run_concurrently
from adtally.sources.cursor import parse_cursor, serialize_cursor
from adtally.sources.readers import Source
from adtally.sources.warehouse import Snapshot, Transaction, Warehouse

RAW_EVENTS_TABLE = "raw_events"
NULL_KEY_GROUPS_TABLE = "unkeyed_groups"
EXPIRED_TOTALS_TABLE = "expired_campaign_days"
EXPIRED_TOTALS_SCHEMA = build_schema(
    build_schema(event_date=DateType(), campaign_id=BIGINT), TRAFFIC_TOTALS_SCHEMA
)


@dataclass(frozen=True)
class RunResult:
    """The number of events a run loaded and the resulting warehouse snapshot."""

    event_count: int
    snapshot: Snapshot

    @property
    def cursor(self) -> datetime | None:
        return parse_cursor(self.snapshot.progress)


def refresh(
    warehouse: Warehouse,
    source: Source | DataFrame,
    start_after: datetime | None = None,
) -> RunResult:
    """Load events whose ``ts`` is after the saved cursor, or all events on the first run.

    The outputs and the new cursor are committed atomically, so a failed run is safe to retry. Nothing is
    written if there are no new events. Late events at or before the cursor are left for ``backfill``.
    ``start_after`` is used as the cursor until one is saved, to support migrating from another system.
    """
    transaction = warehouse.begin()
    batch_df = read_pending_events(
        warehouse.spark, source, parse_cursor(transaction.base.progress) or start_after
    )
    if batch_df.isEmpty():
        return RunResult(0, transaction.base)
    event_count = stage_batch(transaction, batch_df)
    return RunResult(event_count, transaction.commit())


def read_pending_events(
    spark: SparkSession,
    source: Source | DataFrame,
    cursor: datetime | None,
    or_untimed: bool = False,
) -> DataFrame:
    """Read events after the cursor, conformed to ``EVENT_SCHEMA``. ``or_untimed`` also includes null timestamps."""
    if isinstance(source, Source):
        return source.read(spark, EVENT_SCHEMA, cursor, or_untimed)
    return filter_after_cursor(
        conform_to_schema(source, EVENT_SCHEMA), cursor, or_untimed
    )


def backfill(
    warehouse: Warehouse, source: Source | DataFrame, since: datetime | None = None
) -> RunResult:
    """Load events missing from the raw table whose ``ts`` is at or before the cursor, or null.

    Counters are incremented. The cursor is unchanged, as are the stored averages, which reflect a newer batch.
    ``since`` limits the scan of both tables to events with a later or null ``ts``; after migrating from another
    system it must be at least ``start_after``. An event is counted twice if an update moved its ``ts`` across
    ``since``. Events older than the raw table's retention cutoff are skipped.
    """
    transaction = warehouse.begin()
    cursor = parse_cursor(transaction.base.progress)
    if cursor is None:
        return RunResult(0, transaction.base)

    ts = col("ts")
    in_backfill_range = ts <= timestamp_ntz_literal(cursor)
    if retention := transaction.progress.get(EXPIRED_TOTALS_TABLE):
        in_backfill_range &= ts >= timestamp_ntz_literal(parse_utc(retention["before"]))
    candidates_df = read_pending_events(
        warehouse.spark, source, since, or_untimed=True
    ).filter(ts.isNull() | in_backfill_range)
    loaded_ids_df = filter_after_cursor(
        transaction.base.read(RAW_EVENTS_TABLE), since, or_untimed=True
    ).select("event_id")
    # Anti-join on IDs only, then read full rows just for the time range that contains missing events.
    missing_ids_df = materialize(
        candidates_df.select("event_id", "ts").join(loaded_ids_df, "event_id", "anti")
    )
    if missing_ids_df.isEmpty():
        return RunResult(0, transaction.base)
    missing_events_df = candidates_df.filter(
        ts.isNull() | in_time_range(ts, *get_time_range(missing_ids_df, "ts"))
    ).join(missing_ids_df, "event_id", "semi")
    event_count = stage_batch(transaction, missing_events_df, update_averages=False)
    return RunResult(event_count, transaction.commit())


def reset(warehouse: Warehouse) -> Snapshot:
    """Truncate the refresh tables and clear the cursor in one commit. The next refresh is a full load."""
    transaction = warehouse.begin()
    transaction.clear(RAW_EVENTS_TABLE, RAW_EVENT_SCHEMA)
    transaction.clear(NULL_KEY_GROUPS_TABLE, NULL_KEY_GROUP_SCHEMA)
    if EXPIRED_TOTALS_TABLE in transaction.base.tables:
        transaction.clear(EXPIRED_TOTALS_TABLE, EXPIRED_TOTALS_SCHEMA)
    for summary in SUMMARIES:
        transaction.clear(summary.table, summary.schema)
    transaction.progress.update(serialize_cursor(None))
    return transaction.commit()


def stage_batch(
    transaction: Transaction, events: DataFrame, update_averages: bool = True
) -> int:
    """Stage a batch's raw rows, summaries and cursor in ``transaction`` and return the event count.

    The source is read once, and the cursor and null-key counters are observed during the raw table write.
    The summaries are computed from the written copy, so all outputs cover the same events even if more arrive
    during the run, and each summary reads only the columns it needs.
    """
    observation = Observation()
    stored_df = transaction.append(
        RAW_EVENTS_TABLE,
        enrich(events).observe(observation, count("*"), F.max("ts"), null_key_totals()),
    )
    event_count, last_ts, null_key_json = observation.get.values()
    null_key_groups = from_json(lit(null_key_json), ArrayType(NULL_KEY_GROUP_SCHEMA))
    null_key_df = stored_df.sparkSession.range(1, numPartitions=1).select(
        inline(null_key_groups)
    )
    steps = [
        partial(stage_summary, transaction, summary, stored_df, update_averages)
        for summary in SUMMARIES
    ]
    run_concurrently(
        stored_df.sparkSession,
        [*steps, lambda: transaction.append(NULL_KEY_GROUPS_TABLE, null_key_df)],
    )
    cursor_candidates = filter(None, [parse_cursor(transaction.progress), last_ts])
    transaction.progress.update(serialize_cursor(max(cursor_candidates, default=None)))
    return event_count


def stage_summary(
    transaction: Transaction,
    summary: SummarySpec,
    enriched: DataFrame,
    update_averages: bool = True,
) -> None:
    """Merge a batch into a stored summary without rereading earlier batches."""
    merged_df = merge_keyed(
        transaction.base.read(summary.table, summary.schema),
        summary.delta(enriched),
        [summary.key],
        summary.additive,
        rules=None if update_averages else dict.fromkeys(summary.overwritten, KEEP),
    )
    transaction.replace(summary.table, merged_df)
