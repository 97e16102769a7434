from datetime import date, datetime

import pytest

from adtally.plans import corrections, drills, raw_log
from adtally.plans.refresh import (
    EXPIRED_TOTALS_TABLE,
    RAW_EVENTS_TABLE,
    backfill,
    refresh,
    reset,
)
from adtally.schemas import TRACKING_WRITE_SCHEMA
from tests.odd_tables import NAN, ONE_MICROSECOND
from tests.support import assert_rows_equal, event, make_df


def make_event_on_day(name, day, **overrides):
    return event(name, ts=datetime(2024, 1, day), **overrides)


def test_correction_reassigns_campaign_and_fixes_corrupt_cost(spark, warehouse):
    events_df = make_df(
        spark,
        [event("stays"), event("corrupt", cost=NAN), event("moves", campaign_id=102)],
    )
    writes = [
        event("corrupt", write_id=1, cost=7.0),
        event("moves", write_id=2, campaign_id=103),
    ] * 2
    corrections.store_campaign_totals(warehouse, events_df)
    for _ in range(2):
        corrections.correct_campaign_totals(
            warehouse,
            "monday",
            events_df,
            make_df(spark, writes, TRACKING_WRITE_SCHEMA),
        )
    expected = [(101, 2, 2000, 100, 10, 107.0, 1), (103, 1, 1000, 50, 5, 100.0, 0)]
    assert_rows_equal(corrections.campaign_totals(warehouse), expected)


@pytest.mark.parametrize(("corrupt", "sound"), [(9e11, 0.07), (1e300, 5e12)])
def test_retracting_large_cost_preserves_precision_of_remaining_spend(
    spark, warehouse, corrupt, sound
):
    events_df = make_df(
        spark, [event("corrupt", cost=corrupt), event("sound", cost=sound)]
    )
    writes_df = make_df(
        spark, [event("corrupt", write_id=1, cost=0.0)], TRACKING_WRITE_SCHEMA
    )
    corrections.store_campaign_totals(warehouse, events_df)
    corrections.store_daily_totals(warehouse, events_df)
    corrections.correct_campaign_totals(warehouse, "monday", events_df, writes_df)
    corrections.restate_days(warehouse, "monday", events_df, writes_df)
    assert corrections.campaign_totals(warehouse).first().cost == sound
    assert corrections.daily_totals(warehouse).first().cost == sound


def test_restatement_drops_empty_partitions_and_keeps_unaffected_files(
    spark, warehouse
):
    events_df = make_df(
        spark,
        [
            make_event_on_day("quiet", 1),
            make_event_on_day("moves", 2),
            make_event_on_day("same", 3),
        ],
    )
    writes_df = make_df(
        spark,
        [
            make_event_on_day("moves", 4, write_id=1),
            make_event_on_day("same", 3, write_id=2),
        ],
        TRACKING_WRITE_SCHEMA,
    )
    corrections.store_daily_totals(warehouse, events_df)
    files_before = set(warehouse.read(corrections.DAILY_TOTALS_TABLE).inputFiles())
    corrections.restate_days(warehouse, "monday", events_df, writes_df)

    totals_df = corrections.daily_totals(warehouse)
    expected = [(date(2024, 1, day), 50, day != 1) for day in (1, 3, 4)]
    assert_rows_equal(totals_df.select("event_date", "clicks", "restated"), expected)
    (unchanged_file,) = files_before & set(totals_df.inputFiles())
    assert "date=2024-01-01" in unchanged_file


def test_compaction_deduplicates_versions_and_allows_further_appends(spark, warehouse):
    versions = [
        make_event_on_day("a", 1),
        make_event_on_day("a", 1, clicks=None),
        make_event_on_day("b", 2),
        event("untimed", ts=None),
    ]
    raw_log.append_raw(warehouse, make_df(spark, versions * 2))
    compacted = raw_log.compact_raw(warehouse)
    assert compacted.read(RAW_EVENTS_TABLE).count() == len(versions)
    assert compacted.dates(RAW_EVENTS_TABLE) == {date(2024, 1, 1), date(2024, 1, 2)}

    assert raw_log.append_raw(warehouse, make_df(spark, versions)).read(
        RAW_EVENTS_TABLE
    ).count() == 2 * len(versions)
    assert_rows_equal(
        raw_log.compact_raw(warehouse).read(RAW_EVENTS_TABLE),
        compacted.read(RAW_EVENTS_TABLE),
    )


def test_compaction_rewrites_only_partitions_with_new_rows(spark, warehouse):
    raw_log.append_raw(
        warehouse,
        make_df(spark, [make_event_on_day("a", 1), make_event_on_day("b", 2)]),
    )
    day1_folder, day2_folder = raw_log.compact_raw(warehouse).folders(RAW_EVENTS_TABLE)
    raw_log.append_raw(warehouse, make_df(spark, [make_event_on_day("b", 2)]))
    recompacted = raw_log.compact_raw(warehouse)
    assert recompacted.read(RAW_EVENTS_TABLE).count() == 2
    assert day1_folder in recompacted.folders(
        RAW_EVENTS_TABLE
    ) and day2_folder not in recompacted.folders(RAW_EVENTS_TABLE)


def test_retention_rolls_up_expired_rows_once_and_skips_newer_partitions(
    spark, warehouse
):
    as_of = datetime(2024, 1, 10, 12)
    cutoff = datetime(2024, 1, 3, 12)
    timestamps = {"just": cutoff - ONE_MICROSECOND, "edge": cutoff, "none": None}
    events = [
        make_event_on_day("old", 1),
        make_event_on_day("new", 9),
        *(event(name, ts=ts) for name, ts in timestamps.items()),
    ]
    initial_snapshot = raw_log.append_raw(warehouse, make_df(spark, events))
    with pytest.raises(drills.DrillFailure):
        raw_log.expire_raw(
            drills.FaultyWarehouse(warehouse, drills.FailsBeforeCommit), as_of, 7
        )
    assert warehouse.snapshot() == initial_snapshot

    first_snapshot = raw_log.expire_raw(warehouse, as_of, 7)
    assert_rows_equal(
        first_snapshot.read(RAW_EVENTS_TABLE).select("event_id"),
        [("edge",), ("new",), ("none",)],
    )
    assert raw_log.expire_raw(warehouse, as_of, 7) == first_snapshot

    raw_log.append_raw(warehouse, make_df(spark, [make_event_on_day("late", 1)]))
    second_snapshot = raw_log.expire_raw(warehouse, as_of, 7)
    daily_totals_df = raw_log.get_daily_campaign_totals(second_snapshot).selectExpr(
        "day(event_date)", "expired_rows", "raw_rows", "clicks"
    )
    assert_rows_equal(
        daily_totals_df,
        [(1, 2, 0, 100), (3, 1, 1, 100), (9, 0, 1, 50), (None, 0, 1, 50)],
    )
    assert any(
        "2024-01-09" in folder
        for folder in set(first_snapshot.folders(RAW_EVENTS_TABLE))
        & set(second_snapshot.folders(RAW_EVENTS_TABLE))
    )


def test_backfill_skips_expired_events_and_reset_clears_their_totals(spark, warehouse):
    source_df = make_df(
        spark, [make_event_on_day("old", 1), make_event_on_day("new", 9)]
    )
    refresh(warehouse, source_df)
    raw_log.expire_raw(warehouse, datetime(2024, 1, 10), 7)
    assert backfill(warehouse, source_df).event_count == 0
    assert reset(warehouse).read(EXPIRED_TOTALS_TABLE).isEmpty()
