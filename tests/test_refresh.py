import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adtally.operators.summaries import CAMPAIGN_SUMMARY, SUMMARIES
from adtally.plans import drills, raw_log
from adtally.plans.refresh import (
    RAW_EVENTS_TABLE,
    NULL_KEY_GROUPS_TABLE,
    backfill,
    refresh,
    reset,
)
from adtally.plans.status import find_counter_mismatches, collect_output_stats
from adtally.schemas import RAW_EVENT_SCHEMA
from adtally.sources.cursor import load_cursor
from adtally.sources.readers import MissingColumnsError, Source
from adtally.sources.warehouse import Transaction
from tests.odd_tables import ONE_MICROSECOND
from tests.support import make_arrow_table, assert_rows_equal, event, make_df
from tests.worked_example import (
    FIRST_RUN_EVENTS,
    SECOND_RUN_EVENTS,
    EXPECTED_FINAL_TABLES,
)


def assert_worked_example(warehouse):
    for table, rows in EXPECTED_FINAL_TABLES.items():
        assert_rows_equal(warehouse.read(table), rows)
    assert_rows_equal(
        warehouse.read(RAW_EVENTS_TABLE).select("event_id"),
        [(f"e{i}",) for i in range(1, 6)],
    )


def list_files(warehouse):
    return set(Path(warehouse.root).rglob("*"))


def test_counters_accumulate_and_averages_reflect_latest_batch(spark, warehouse):
    first_run = refresh(warehouse, make_df(spark, FIRST_RUN_EVENTS))
    assert (first_run.event_count, first_run.cursor) == (3, datetime(2024, 1, 1, 10))
    campaign_df = warehouse.read(CAMPAIGN_SUMMARY.table).filter("campaign_id = 101")
    assert_rows_equal(campaign_df, [(101, 1100, 50, 5, 0.025, 1.0, 10.0, 0.025)])

    source_df = make_df(spark, FIRST_RUN_EVENTS + SECOND_RUN_EVENTS)
    second_run = refresh(warehouse, source_df)
    assert (second_run.event_count, second_run.cursor) == (2, datetime(2024, 1, 7, 23))
    assert (
        load_cursor(spark, warehouse.commit_path(second_run.snapshot.version))
        == second_run.cursor
    )
    assert_worked_example(warehouse)

    files_before = list_files(warehouse)
    noop_run = refresh(warehouse, source_df)
    assert (noop_run.event_count, noop_run.cursor, list_files(warehouse)) == (
        0,
        second_run.cursor,
        files_before,
    )


def test_cursor_has_microsecond_precision_and_null_timestamps_load_only_without_cursor(
    spark, warehouse
):
    noon = datetime(2024, 1, 1, 12, 0, 0, 5)
    rows = [event("noon", ts=noon), event("untimed", ts=None)]
    refresh(warehouse, make_df(spark, rows))
    rows += [
        event("tied", ts=noon),
        event("just after", ts=noon + ONE_MICROSECOND),
        event("untimed too", ts=None),
    ]
    refresh(warehouse, make_df(spark, rows))
    assert_rows_equal(
        warehouse.read(RAW_EVENTS_TABLE).select("event_id"),
        [("noon",), ("untimed",), ("just after",)],
    )


@pytest.mark.parametrize(
    "fault",
    [drills.FailsAfterRawWrite, drills.FailsBeforeCommit, drills.FailsAfterCommit],
)
def test_failed_refresh_is_atomic_and_safe_to_retry(spark, warehouse, fault):
    snapshot_before = refresh(warehouse, make_df(spark, FIRST_RUN_EVENTS)).snapshot
    source_df = make_df(spark, FIRST_RUN_EVENTS + SECOND_RUN_EVENTS)
    with pytest.raises(drills.DrillFailure):
        refresh(drills.FaultyWarehouse(warehouse, fault), source_df)
    if fault is not drills.FailsAfterCommit:
        assert warehouse.snapshot() == snapshot_before

    refresh(warehouse, source_df)
    assert_worked_example(warehouse)


def test_events_arriving_mid_run_are_deferred_to_next_run(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(make_arrow_table(FIRST_RUN_EVENTS), landing_dir / "first.parquet")

    class MidRunArrivalTransaction(Transaction):
        def append(self, table, rows):
            result = super().append(table, rows)
            pq.write_table(
                make_arrow_table(SECOND_RUN_EVENTS), landing_dir / "second.parquet"
            )
            return result

    run = refresh(
        drills.FaultyWarehouse(warehouse, MidRunArrivalTransaction),
        Source(str(landing_dir)),
    )
    assert_rows_equal(
        collect_output_stats({1: run.snapshot}).select("clicks", "last_ts"),
        [(60, datetime(2024, 1, 1, 10))] * 6,
    )
    refresh(warehouse, Source(str(landing_dir)))
    assert_worked_example(warehouse)


def test_external_initial_cursor_applies_until_cursor_is_saved(spark, warehouse):
    initial_cursor = datetime(2024, 1, 1, 9, 30)
    assert [
        refresh(warehouse, make_df(spark, FIRST_RUN_EVENTS), initial_cursor).event_count
        for _ in range(2)
    ] == [1, 0]


def test_null_key_groups_are_written_to_separate_table(spark, warehouse):
    rows = [event("a"), event("b", campaign_id=None, hour=None), event("c", hour=None)]
    snapshot = refresh(warehouse, make_df(spark, rows)).snapshot
    assert_rows_equal(
        snapshot.read(NULL_KEY_GROUPS_TABLE),
        [("campaign_summary", 1, 1000, 50, 5), ("hourly_stats", 2, 2000, 100, 10)],
    )
    assert_rows_equal(snapshot.read("hourly_stats"), [(9, 1000, 50, 5)])
    assert snapshot.read(RAW_EVENTS_TABLE).count() == 3


def test_reconciliation_detects_raw_rows_missing_from_summaries(spark, warehouse):
    consistent_snapshot = refresh(
        warehouse,
        make_df(spark, [*FIRST_RUN_EVENTS, {"event_id": "bare", "clicks": 3}]),
    ).snapshot
    assert find_counter_mismatches(consistent_snapshot).isEmpty()
    uncounted_df = make_df(
        spark, [{"event_id": "uncounted", "industry": "Mining", "hour": 3, "clicks": 7}]
    )
    expected = [
        ("industry_summary", "Mining", "clicks", -7),
        ("hourly_stats", "3", "clicks", -7),
    ]
    assert_rows_equal(
        find_counter_mismatches(raw_log.append_raw(warehouse, uncounted_df)), expected
    )


def test_reset_truncates_tables_preserves_schemas_and_clears_cursor(spark, warehouse):
    loaded_snapshot = refresh(warehouse, make_df(spark, FIRST_RUN_EVENTS)).snapshot
    reset_snapshot = reset(warehouse)
    for table, schema in {
        RAW_EVENTS_TABLE: RAW_EVENT_SCHEMA,
        **{s.table: s.schema for s in SUMMARIES},
    }.items():
        assert (
            reset_snapshot.read(table).schema
            == loaded_snapshot.read(table).schema
            == schema
        )
        assert reset_snapshot.read(table).isEmpty()
    assert refresh(warehouse, make_df(spark, FIRST_RUN_EVENTS)).event_count == len(
        FIRST_RUN_EVENTS
    )


def test_backfill_loads_skipped_events_once_and_ignores_events_after_cursor(
    spark, warehouse
):
    cursor = refresh(warehouse, make_df(spark, FIRST_RUN_EVENTS)).cursor
    source_df = make_df(
        spark,
        [
            *FIRST_RUN_EVENTS,
            *SECOND_RUN_EVENTS,
            event("untimed", ts=None, campaign_id=104),
        ],
    )

    backfill_run = backfill(warehouse, source_df)
    assert (backfill_run.event_count, backfill_run.cursor) == (2, cursor)
    assert_rows_equal(
        warehouse.read(CAMPAIGN_SUMMARY.table).select(
            "campaign_id", "total_clicks", "avg_cpc"
        ),
        [(101, 50, 1.0), (102, 30, 20.0), (104, 50, 2.0)],
    )
    rerun = backfill(warehouse, source_df)
    assert (rerun.event_count, rerun.snapshot.version) == (
        0,
        backfill_run.snapshot.version,
    )
    assert refresh(warehouse, source_df).event_count == 2
    assert_rows_equal(
        warehouse.read(RAW_EVENTS_TABLE).select("event_id"),
        source_df.select("event_id"),
    )


def test_backfill_with_since_skips_older_events(spark, warehouse):
    refresh(warehouse, make_df(spark, FIRST_RUN_EVENTS))
    source_df = make_df(
        spark,
        [
            *FIRST_RUN_EVENTS,
            *SECOND_RUN_EVENTS,
            event("ancient", ts=datetime(2020, 1, 1)),
        ],
    )
    assert (
        backfill(warehouse, source_df, since=datetime(2024, 1, 1, 9, 15)).event_count
        == 1
    )


def test_backfill_with_since_loads_null_timestamp_event_once(spark, warehouse):
    refresh(warehouse, make_df(spark, [*FIRST_RUN_EVENTS, event("loaded", ts=None)]))
    source_df = make_df(
        spark, [*FIRST_RUN_EVENTS, event("loaded", ts=None), event("skipped", ts=None)]
    )
    assert [
        backfill(warehouse, source_df, since=datetime(2024, 1, 1)).event_count
        for _ in range(2)
    ] == [1, 0]


@pytest.mark.parametrize("older_files", [1, 100])
def test_file_with_missing_column_fails_run_before_any_commit(
    spark, warehouse, tmp_path, older_files
):
    (source_dir := tmp_path / "source files").mkdir()
    for i in range(older_files):
        pq.write_table(
            make_arrow_table(FIRST_RUN_EVENTS),
            older_path := source_dir / f"{i}-older.parquet",
        )
        os.utime(older_path, (i, i))
    pq.write_table(
        make_arrow_table(SECOND_RUN_EVENTS).rename_columns({"cost": "cost in cents"}),
        source_dir / "2.parquet",
    )
    for start_run in (
        lambda source: refresh(warehouse, source),
        lambda source: source.stream(spark),
    ):
        with pytest.raises(
            MissingColumnsError, match="2.parquet lacks the columns cost"
        ):
            start_run(Source(str(source_dir)))
    assert warehouse.snapshot().version == 0


def test_refresh_runs_one_probe_query_plus_one_action_per_table(spark, warehouse):
    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .last()
            .executionId()
        )

    source_df = make_df(spark, FIRST_RUN_EVENTS)
    source_df.count()
    execution_id_before = get_last_execution_id()
    refresh(warehouse, source_df)
    assert get_last_execution_id() - execution_id_before == 8
