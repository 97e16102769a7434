"""Test reports against hand-computed results, using different parameters from the predefined queries."""

from datetime import date, datetime, timedelta

from adtally.reports import campaigns, jobs, overview, publishers
from adtally.schemas import JOB_POSTING_SCHEMA
from tests.support import assert_rows_equal, event, make_df


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def test_period_kpis_include_period_start_and_count_distinct_jobs(spark):
    job_timestamps = [(1, day(9)), (1, day(7)), (2, day(7)), (3, day(10)), (None, None)]
    events_df = make_df(
        spark, [event("e", job_id=job, ts=ts) for job, ts in job_timestamps]
    )
    kpis_df = overview.period_kpis(events_df, day(10), days=[3, 1]).select(
        "period_name", "event_count", "job_count"
    )
    assert_rows_equal(kpis_df, [("1d", 1, 1), ("3d", 3, 2), ("all", 5, 3)])


def test_daily_trend_fills_date_gaps_and_uses_seven_day_rolling_window(spark):
    trend_df = campaigns.daily_trend(
        make_df(spark, [event("a", ts=day(1)), event("b", ts=day(9), clicks=3)])
    )
    rolling_clicks = [50] * 7 + [0, 3]
    expected = [
        (date(2024, 1, day_of_month), clicks)
        for day_of_month, clicks in enumerate(rolling_clicks, 1)
    ]
    assert_rows_equal(trend_df.select("event_date", "clicks_7d"), expected)


def test_campaigns_link_transitively_across_both_tables_ignoring_null_job_ids(spark):
    edges = [(1, 3), (1, 2), (2, 2), (None, 3), (None, 4)]
    events_df = make_df(
        spark, [event("e", job_id=job, campaign_id=campaign) for job, campaign in edges]
    )
    postings_df = make_df(spark, [{"job_id": 2, "campaign_id": 1}], JOB_POSTING_SCHEMA)
    expected = [(campaign, 1, 3, 20, 400.0) for campaign in (1, 2, 3)]
    assert_rows_equal(
        campaigns.group_linked_campaigns(events_df, postings_df),
        [*expected, (4, 4, 1, 5, 100.0)],
    )


def test_cpa_percentiles_are_discrete_and_count_ties(spark):
    events_df = make_df(
        spark,
        [
            event("e", apply_count=1, cost=cost)
            for cost in (1.0, 1.0, 1.0, 4.0, 9.0, -2.0)
        ],
    )
    assert_rows_equal(
        publishers.cpa_percentiles(events_df, [60, 61, 81]),
        [(1, 5, 1.0, 4.0, 9.0, 9.0)],
    )


def test_ctr_anomalies_compare_each_day_with_trailing_median(spark):
    daily_clicks = [10, 30, 40, 71, 27]
    events_df = make_df(
        spark,
        [
            event("e", ts=day(i), clicks=count)
            for i, count in enumerate(daily_clicks, 1)
        ],
    )
    verdicts_df = publishers.ctr_anomalies(
        events_df, lookback_days=2, min_days=2
    ).select("clicks", "verdict")
    assert_rows_equal(
        verdicts_df,
        zip(daily_clicks, ["unknown", "unknown", "normal", "high", "low"], strict=True),
    )


def test_cheaper_share_excludes_jobs_with_equal_cpa(spark):
    costs = {1: 10.0, 2: 20.0, 3: 20.0}
    events_df = make_df(
        spark,
        [
            event("e", job_id=job, apply_count=1, cost=cost)
            for job, cost in costs.items()
        ],
    )
    postings_df = make_df(
        spark, [{"job_id": job, "industry": "IT"} for job in costs], JOB_POSTING_SCHEMA
    )
    benchmark_df = jobs.benchmark_cpa(events_df, postings_df).select(
        "job_id", "peer_cpa", "cheaper_share"
    )
    assert_rows_equal(benchmark_df, [(1, 20.0, 0.0), (2, 15.0, 0.5), (3, 15.0, 0.5)])


def test_peer_cpa_keeps_precision_with_extreme_cost_outlier(spark):
    costs = {1: 1e30, 2: 0.1, 3: 0.2}
    events_df = make_df(
        spark,
        [
            event("e", job_id=job, apply_count=1, cost=cost)
            for job, cost in costs.items()
        ],
    )
    postings_df = make_df(
        spark, [{"job_id": job, "industry": "IT"} for job in costs], JOB_POSTING_SCHEMA
    )
    assert_rows_equal(
        jobs.benchmark_cpa(events_df, postings_df).select("job_id", "peer_cpa"),
        [(1, 0.15), (2, 5e29), (3, 5e29)],
    )


def test_target_counts_when_first_reached_even_if_running_total_drops(spark):
    rows = [
        event("e", ts=day(1) + timedelta(minutes=90 * n), apply_count=count)
        for n, count in enumerate([4, 6, -8])
    ]
    progress_df = jobs.time_to_applications(make_df(spark, rows), target=10)
    assert_rows_equal(progress_df, [(10, day(1), 2, rows[1]["ts"], 2, 200.0, 1.5)])
