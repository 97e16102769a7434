import math

import pandas as pd
import pytest

from adtally.reports import estimates, queries
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    event,
    make_df,
    read_tracking_pandas,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_data_dir("sf0.1")


def test_active_job_estimates_are_within_tolerance(spark, folder):
    events_pdf = read_tracking_pandas(folder).dropna(
        subset=["publisher_id", "job_id", "ts"]
    )
    weekly_pdf = events_pdf.assign(
        week=events_pdf.ts.dt.to_period("W").dt.start_time.dt.date.astype(str)
    )
    grouped_job_ids = (
        pd.concat([weekly_pdf, events_pdf.assign(week="None")])
        .groupby(["publisher_id", "week"])
        .job_id
    )
    event_counts = grouped_job_ids.size().to_dict()
    job_counts = grouped_job_ids.nunique().to_dict()

    rows = queries.approx_active_jobs(spark, folder).collect()
    actual = {(row.publisher_id, str(row.week_start)): row for row in rows}
    assert {key: row.event_count for key, row in actual.items()} == event_counts
    assert all(
        abs(row.job_estimate - job_counts[key]) <= max(0.03 * job_counts[key], 1)
        for key, row in actual.items()
    )


def test_job_in_multiple_batches_is_counted_once(spark, warehouse):
    for batch_id, job_ids in {"monday": [1, 2], "tuesday": [2, 3]}.items():
        estimates.update_job_sketches(
            warehouse,
            batch_id,
            make_df(spark, [event(batch_id, job_id=job_id) for job_id in job_ids]),
        )
    assert_rows_equal(
        estimates.active_jobs(warehouse).select("event_count", "job_estimate"),
        [(4, 3), (4, 3)],
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, folder):
    events_pdf = read_tracking_pandas(folder).dropna(subset=["ts"])
    lag_seconds = (
        (events_pdf.written_at - events_pdf.ts) / pd.Timedelta(microseconds=1) / 1e6
    )
    lags_by_publisher = lag_seconds.groupby(events_pdf.publisher_id, dropna=False)
    expected_lags = {
        None if pd.isna(key) else key: sorted(lags) for key, lags in lags_by_publisher
    }

    rows = queries.approx_arrival_lag(spark, folder).collect()
    assert len(rows) == len(expected_lags)
    for row in rows:
        lags = expected_lags[row.publisher_id]
        assert (row.event_count, row.min_lag, row.max_lag) == (
            len(lags),
            lags[0],
            lags[-1],
        )
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(lags)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(lags))
            assert lags[min_rank - 1] <= row[f"lag_p{percentile}"] <= lags[max_rank - 1]


def test_reports_all_heavy_hitter_placements_and_excludes_low_volume_ones(
    spark, folder
):
    events_pdf = read_tracking_pandas(folder)
    exact_clicks = (
        events_pdf[events_pdf.clicks > 0]
        .groupby(["job_id", "publisher_id"])
        .clicks.sum()
    )
    grand_total = exact_clicks.sum()

    actual = {
        (row.job_id, row.publisher_id): row
        for row in queries.approx_heavy_placements(spark, folder).collect()
    }
    assert set(exact_clicks[exact_clicks >= grand_total / 1000].index) <= actual.keys()
    for placement, row in actual.items():
        assert row.total_clicks == grand_total
        assert (
            abs(row.click_estimate - exact_clicks[placement])
            <= grand_total / 2000
            <= exact_clicks[placement]
        )
