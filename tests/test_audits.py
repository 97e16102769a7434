"""Boundary-condition tests for each audit, with hand-computed expected results."""

from datetime import datetime, timedelta

from adtally.audits import counters, dimensions, source
from adtally.schemas import (
    CAMPAIGN_STATE_SCHEMA,
    JOB_POSTING_SCHEMA,
    PUBLISHER_SCHEMA,
    TRACKING_WRITE_SCHEMA,
)
from tests.odd_tables import ONE_MICROSECOND
from tests.support import assert_rows_equal, event, make_df

NINE, TEN, ELEVEN = (datetime(2024, 1, 1, hour) for hour in (9, 10, 11))


def test_late_event_is_missed_only_after_watermark_advances(spark):
    events = make_df(
        spark,
        [
            event(
                "sets the cursor",
                publisher_id=1,
                ts=TEN,
                written_at=TEN - ONE_MICROSECOND,
            ),
            event("same run", publisher_id=2, ts=NINE, written_at=TEN),
            event(
                "next run", publisher_id=3, ts=NINE, written_at=TEN + ONE_MICROSECOND
            ),
            event("ties", publisher_id=4, ts=TEN, written_at=ELEVEN),
        ],
    )
    missed_counts = counters.count_missed_late_events(events).select(
        "publisher_id", "lost_events"
    )
    assert_rows_equal(missed_counts, [(1, 0), (2, 0), (3, 1), (4, 1)])
    expected = [(0, 2, 0.5, 200.0), (60, 1, 0.25, 100.0), (61, 0, 0.0, 0.0)]
    assert_rows_equal(
        counters.count_missed_events_by_lookback(events, [0, 60, 61]), expected
    )


def test_reconciliation_detects_double_counted_and_missed_updates(spark):
    events = [event("a"), event("b", campaign_id=102), event("c", campaign_id=103)]
    writes = [
        event("a", write_id=1, ts=TEN),
        event("b", write_id=2, campaign_id=102, clicks=7),
    ]
    assert_rows_equal(
        counters.reconcile_campaigns(
            make_df(spark, events), make_df(spark, writes * 2, TRACKING_WRITE_SCHEMA)
        ),
        [
            (101, 100, 50, 10, 5, 1, 0, False),
            (102, 50, 7, 5, 5, 0, 1, False),
            (103, 50, 50, 5, 5, 0, 0, True),
        ],
    )


def test_detects_overflow_even_if_reversed_by_negative_delta(spark):
    deltas = {101: [10, 1, -50], 102: [-50, 10, 1]}
    rows = [
        event(f"{campaign_id}-{i}", campaign_id=campaign_id, impressions=delta)
        for campaign_id in deltas
        for i, delta in enumerate(deltas[campaign_id])
    ]
    initial_state = make_df(
        spark,
        [
            {"campaign_id": campaign_id, "total_impressions": 90}
            for campaign_id in deltas
        ],
        CAMPAIGN_STATE_SCHEMA,
    )
    assert_rows_equal(
        counters.find_counter_overflows(make_df(spark, rows), initial_state, limit=100),
        [(101, 90, "101-1", NINE, 101, 51)],
    )


def test_duplicates_must_also_match_on_string_columns(spark):
    rows = [
        event("b", device=None),
        event("c", device=None),
        event("a", device=None, written_at=TEN),
        event("other device", device=""),
    ]
    assert_rows_equal(
        source.find_duplicate_events(make_df(spark, rows)),
        [(event_id, "b", 3, 101, 100.0) for event_id in "ac"],
    )


def test_reverting_publisher_name_starts_new_version(spark):
    history = [
        ("a", NINE, "Old"),
        ("b", NINE, "Old"),
        ("c", TEN, "New"),
        ("d", TEN, None),
        ("e", TEN, "Old"),
    ]
    events = make_df(
        spark,
        [event(event_id, ts=ts, publisher_name=name) for event_id, ts, name in history],
    )
    assert_rows_equal(
        dimensions.build_publisher_versions(events).drop(
            "publisher_id", "publisher_quality"
        ),
        [(1, "Old", NINE, TEN, 2), (2, "New", TEN, TEN, 1), (3, "Old", TEN, None, 1)],
    )


def test_drift_distinguishes_changed_attributes_from_unmatched_ids(spark):
    publishers = make_df(spark, [event("", publisher_quality=None)], PUBLISHER_SCHEMA)
    assert_rows_equal(
        dimensions.find_attribute_drift(
            make_df(spark, [event("a")]),
            publishers,
            make_df(spark, [], JOB_POSTING_SCHEMA),
        ),
        [
            ("publisher", 1, "publisher_quality", 1, NINE, NINE),
            ("job", 10, "unlisted", 1, NINE, NINE),
        ],
    )


def test_job_is_idle_without_impressions_in_last_two_weeks(spark):
    now = NINE + timedelta(weeks=2)
    rows = [
        event("a", job_id=1),
        event("b", job_id=2, ts=NINE - ONE_MICROSECOND),
        event("c", job_id=3, impressions=0),
    ]
    jobs = make_df(
        spark, [{"job_id": job_id} for job_id in (1, 2, 3)], JOB_POSTING_SCHEMA
    )
    idle_jobs = dimensions.find_idle_jobs(jobs, make_df(spark, rows), now)
    assert_rows_equal(idle_jobs.select("job_id", "idle_days"), [(2, 14), (3, None)])
