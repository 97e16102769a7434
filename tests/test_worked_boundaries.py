"""Edge-case tests for catalog queries, using small inputs and hand-calculated expected rows."""

from datetime import date, datetime, timedelta

import pytest

from adtally.catalog import discover_queries
from adtally.period import LAST_TWO_WEEKS_START, LAST_WEEK_START
from tests.odd_tables import INT_MAX, NAN, ONE_MICROSECOND, write_tables
from tests.support import assert_rows_equal, event

MONDAY = datetime(2024, 1, 8)
WEEK = timedelta(weeks=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on default events with the given overrides, plus any extra tables."""

    def run_query(query_name, *event_overrides, **extra_tables):
        tracking = [
            event(str(index), **overrides)
            for index, overrides in enumerate(event_overrides)
        ]
        return discover_queries()[query_name](
            spark, write_tables(tmp_path, {"tracking": tracking, **extra_tables})
        )

    return run_query


def make_row_dicts(columns: str, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_spelling_variants_differ_only_in_case_surrounding_whitespace_or_unicode_form(
    run,
):
    canonical_names = ["Café", "Straße"]
    variant_to_canonical = {
        "\tcafé": "Café",
        "CAFE\u0301\xa0": "Café",
        "STRASSE": "Straße",
    }
    non_variants = ["Cafe", "Ca\u200bfé", "Ca fé", "はし", "ハシ"]
    result_df = run(
        "spelling_variants",
        *[
            {"industry": name}
            for name in [
                *canonical_names,
                *canonical_names,
                *variant_to_canonical,
                *non_variants,
            ]
        ]
    )
    assert_rows_equal(
        result_df,
        [
            ("industry", variant, canonical, 1)
            for variant, canonical in variant_to_canonical.items()
        ],
    )


def test_quality_rules_use_inclusive_bounds_and_ignore_nulls(run):
    at_bounds = {"impressions": 50, "apply_count": 50, "quality_score": 100}
    out_of_bounds = {
        "impressions": 49,
        "apply_count": 51,
        "quality_score": 101,
        "bid": 3,
        "device": "Mobile",
    }
    publishers = [{"publisher_id": 1, "bid_lo": 2, "bid_hi": 2}]
    report_df = run(
        "source_quality_report",
        at_bounds,
        out_of_bounds,
        {"clicks": None},
        {"ts": None},
        publishers=publishers,
    )
    violated_value_rules = "clicks_over_impressions applies_over_clicks score_range bid_range cost_mismatch unknown_device"
    violated_rules = [*violated_value_rules.split(), "null_clicks", "null_ts"]
    assert_rows_equal(
        report_df.filter("violations > 0"), [(rule, 1, 0.25) for rule in violated_rules]
    )
    assert report_df.count() == 28


def test_segment_cube_distinguishes_null_values_from_subtotals(run):
    cube_df = run(
        "segment_cube",
        {"industry": None},
        {"industry": None, "job_id": None},
        {"cost": -30.0},
    )
    by_industry_df = cube_df.filter("all_locations AND all_devices")
    result_df = by_industry_df.select(
        "all_industries", "industry", "event_count", "job_count", "cost"
    )
    assert_rows_equal(
        result_df,
        [
            (False, None, 2, 1, 200.0),
            (False, "Retail", 1, 1, -30.0),
            (True, None, 3, 1, 170.0),
        ],
    )


def test_funnel_puts_max_score_in_top_band_and_does_not_treat_null_applies_as_zero(run):
    events = make_row_dicts(
        "quality_score apply_count", (100, 0), (90, None), (89, 4), (101, 5), (-1, 5)
    )
    result_df = run("quality_band_funnel", *events).select(
        "score_band", "event_count", "fruitless_cost", "cpa"
    )
    assert_rows_equal(
        result_df, [(90, 2, 100.0, 0.0), (80, 1, 0.0, 25.0), (None, 2, 0.0, 20.0)]
    )


def test_campaign_history_splits_batches_at_midnight_and_weights_averages_by_event_count(
    run,
):
    events = make_row_dicts(
        "written_at clicks",
        (MONDAY - ONE_MICROSECOND, 100),
        (MONDAY, 400),
        (MONDAY, 400),
        (MONDAY + WEEK, None),
    )
    history_df = run("campaign_state_history", *events)
    result_df = history_df.select(
        "batch_date", "total_clicks", "batch_avg_ctr", "lifetime_avg_ctr"
    )
    expected = {7: (100, 0.1, 0.1), 8: (900, 0.4, 0.3), 15: (900, None, 0.3)}
    assert_rows_equal(
        result_df, [(date(2024, 1, day), *metrics) for day, metrics in expected.items()]
    )


def test_top_campaigns_excludes_eleventh_but_counts_it_in_share_denominator(run):
    events = make_row_dicts(
        "campaign_id apply_count",
        (11, 10),
        *[(campaign_id, 1) for campaign_id in range(1, 11)],
        (None, 99)
    )
    result_df = run("top_campaigns_per_industry", *events).select(
        "place", "campaign_id", "apply_share"
    )
    assert_rows_equal(
        result_df,
        [
            (1, 11, 0.5),
            *[(campaign_id + 1, campaign_id, 0.05) for campaign_id in range(1, 10)],
        ],
    )


def test_heatmap_returns_all_cells_and_counts_only_valid_stored_buckets(run):
    events = make_row_dicts(
        "day_of_week hour clicks", (1, 0, 10), (7, 23, 30), (7, 24, 9), (0, 5, 9)
    )
    heatmap_df = run("hour_weekday_heatmap", *events)
    assert heatmap_df.count() == 168
    non_empty_df = heatmap_df.filter("event_count > 0").select(
        "day_of_week", "hour", "ctr", "click_share"
    )
    assert_rows_equal(non_empty_df, [(1, 0, 0.01, 0.25), (7, 23, 0.03, 0.75)])


def test_weekly_ranks_allow_ties_and_previous_values_are_null_after_gap(run):
    previous_week_rows = [
        (1, MONDAY - ONE_MICROSECOND, 4),
        (2, MONDAY - ONE_MICROSECOND, 4),
        (3, MONDAY - WEEK, 0),
    ]
    events = make_row_dicts(
        "publisher_id ts apply_count",
        *previous_week_rows,
        (1, MONDAY, 6),
        (3, MONDAY, 7),
        (2, MONDAY + WEEK, 1)
    )
    result_df = run("publisher_weekly_change", *events).filter(
        "week_start >= '2024-01-08'"
    )
    result_df = result_df.select(
        "publisher_id", "week_rank", "previous_applies", "previous_rank", "growth"
    )
    assert_rows_equal(
        result_df, [(1, 2, 4, 1, 0.5), (3, 1, 0, 3, None), (2, 1, None, None, None)]
    )


def test_bid_regression_requires_distinct_bids_and_correlation_requires_distinct_ctrs(
    run,
):
    rising_ctr_rows = [(1, 1, 100), (1, 3, 200), (1, 0, 5), (1, 9, 1001)]
    constant_ctr_rows = [(2, 1, 70), (2, 5, 70)]
    constant_bid_rows = [(3, 2, 0), (3, 2, 9)]
    result_df = run(
        "bid_response",
        *make_row_dicts(
            "publisher_id bid clicks",
            *rising_ctr_rows,
            *constant_ctr_rows,
            *constant_bid_rows
        )
    )
    expected = [(1, 0.05, 0.05, 1.0), (2, 0.0, 0.07, None), (3, None, None, None)]
    assert_rows_equal(
        result_df.select("publisher_id", "slope", "intercept", "correlation"), expected
    )


def test_best_publisher_breaks_cpa_ties_by_highest_apply_count(run):
    events = make_row_dicts(
        "publisher_id apply_count cost",
        (1, 1, 5.0),
        (3, 2, 10.0),
        (2, 2, 10.0),
        (2, 0, NAN),
        (4, 9, 0.0),
    )
    assert_rows_equal(
        run("best_publisher_per_job", *events), [(10, 2, None, 2, 10.0, 5.0, 3, 5.0, 3)]
    )


def test_spend_ranks_break_ties_by_id_and_skip_jobs_without_spend(run):
    events = make_row_dicts(
        "job_id cost apply_count",
        (3, 25.0, 1),
        (2, 25.0, 3),
        (1, 50.0, 0),
        (1, NAN, 0),
        (4, -5.0, 9),
    )
    expected = [
        (1, 50.0, 0, 1, 0.5, 0.0),
        (2, 25.0, 3, 2, 0.75, 0.75),
        (3, 25.0, 1, 3, 1.0, 1.0),
    ]
    assert_rows_equal(run("job_spend_concentration", *events), expected)


def test_job_cohort_age_increments_at_calendar_week_boundary(run):
    events = make_row_dicts(
        "job_id ts",
        (1, MONDAY - ONE_MICROSECOND),
        (1, MONDAY),
        (2, MONDAY - WEEK),
        (3, MONDAY),
        (3, None),
    )
    result_df = run("job_cohort_decay", *events).select(
        "cohort_week", "age_weeks", "cohort_jobs", "active_share"
    )
    assert_rows_equal(
        result_df,
        [
            (date(2024, 1, 1), 0, 2, 1.0),
            (date(2024, 1, 1), 1, 2, 0.5),
            (date(2024, 1, 8), 0, 1, 1.0),
        ],
    )


def test_lifetime_averages_are_weighted_by_event_count_across_batches(run):
    batch_rows = [
        (LAST_TWO_WEEKS_START, 10, MONDAY),
        (LAST_TWO_WEEKS_START, 20, None),
        (LAST_WEEK_START, 90, MONDAY - WEEK),
    ]
    events = make_row_dicts(
        "written_at quality_score ts",
        *batch_rows,
        (LAST_WEEK_START + ONE_MICROSECOND, None, None)
    )
    result_df = run("merge_lifetime_averages", *events)
    assert_rows_equal(
        result_df.select("event_count", "first_ts", "last_ts", "avg_quality"),
        [(4, MONDAY - WEEK, MONDAY, 40.0)],
    )


def test_sliding_windows_include_start_and_exclude_end(run):
    events = make_row_dicts(
        "ts apply_count", (MONDAY - ONE_MICROSECOND, None), (MONDAY, 5), (None, 5)
    )
    result_df = run("stream_sliding_campaign_kpis", *events)
    metrics_by_hour_offset = {
        -24: (1, 0.0, True),
        **dict.fromkeys([-18, -12, -6], (2, 40.0, False)),
        0: (1, 20.0, False),
    }
    expected = [
        (MONDAY + timedelta(hours=hours), *metrics)
        for hours, metrics in metrics_by_hour_offset.items()
    ]
    assert_rows_equal(
        result_df.select("window_start", "event_count", "cpa", "fruitless"), expected
    )


def test_report_totals_deduplicate_reports_and_do_not_overflow(run):
    reports = [event("big", clicks=INT_MAX, bid=4, ts=None)] * 2 + [
        event("unlisted", job_id=99, bid=None)
    ]
    totals_df = run(
        "stream_report_totals",
        ad_reports=reports,
        publishers=[event("p")],
        job_postings=[event("j")],
    )
    assert_rows_equal(
        totals_df,
        [
            ("Retail", "MED", 1, 1000, INT_MAX, 5, 4.0 * INT_MAX),
            (None, "MED", 1, 1000, 50, 5, 0.0),
        ],
    )


def test_corrected_totals_use_latest_version_by_time_then_write_id_and_ignore_redeliveries(
    run,
):
    versions = make_row_dicts(
        "write_id written_at publisher_id",
        (9, MONDAY - ONE_MICROSECOND, 7),
        (2, MONDAY, 8),
        (3, MONDAY, None),
    )
    writes = [event("rewritten", **version) for version in versions] + [
        event("redelivered", write_id=4)
    ] * 2
    expected = [(None, 1, 1, 1000, 50, 5, 100.0), (1, 1, 0, 1000, 50, 5, 100.0)]
    assert_rows_equal(run("stream_corrected_totals", tracking_writes=writes), expected)


def test_correction_feed_accepts_delays_from_zero_to_one_week_inclusive(run):
    delays = enumerate(
        [-ONE_MICROSECOND, 0 * ONE_MICROSECOND, WEEK, WEEK + ONE_MICROSECOND]
    )
    null_metrics = {"clicks": None, "cost": None}
    writes = [
        event("0", write_id=write_id, written_at=MONDAY + delay, **null_metrics)
        for write_id, delay in delays
    ]
    feed_df = run(
        "stream_correction_feed", {"written_at": MONDAY}, tracking_writes=writes * 2
    )
    assert_rows_equal(
        feed_df, [(write_id, "0", 101, 101, 100.0, None, -50, 0) for write_id in (1, 2)]
    )
