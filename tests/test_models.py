"""Validate the models against reference implementations or holdout data."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from adtally.functions.times import timestamp_ntz_literal
from adtally.models import (
    budget,
    forecast,
    queries,
    rates,
    recommendations,
    segments,
    traffic,
)
from adtally.period import LAST_TWO_WEEKS_START, LAST_WEEK_START
from adtally.schemas import PUBLISHER_SCHEMA
from adtally.sources.readers import read_table, read_tracking
from tests.odd_tables import NAN
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    event,
    make_df,
    settings,
    read_tracking_pandas,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def split(events):
    return (
        events[events.ts < LAST_TWO_WEEKS_START],
        events[events.ts >= LAST_TWO_WEEKS_START],
    )


def test_click_rate_model_beats_global_rate_on_holdout(spark):
    events = read_tracking_pandas(get_data_dir("sf0.01")).query(
        "impressions > 0 and 0 <= clicks <= impressions"
    )
    training, holdout = split(events)
    scored = to_pandas(queries.click_rate_model(spark, get_data_dir("sf0.01")))

    def absolute_error(rate):
        return (rate * scored.impressions - scored.clicks).abs().sum()

    assert sorted(scored.event_id) == sorted(holdout.event_id)
    assert absolute_error(scored.predicted_ctr) < 0.7 * absolute_error(
        training.clicks.sum() / training.impressions.sum()
    )


def test_application_model_beats_base_rate_and_is_calibrated_on_holdout(spark):
    training, holdout = split(
        read_tracking_pandas(get_data_dir("sf0.01")).query(
            "clicks > 0 and apply_count >= 0"
        )
    )
    scored = to_pandas(queries.application_model(spark, get_data_dir("sf0.01")))

    def brier_score(probability):
        return ((probability - scored.applied) ** 2).mean()

    assert sorted(scored.event_id) == sorted(holdout.event_id)
    assert brier_score(scored.probability) < 0.75 * brier_score(
        (training.apply_count > 0).mean()
    )
    assert scored.probability.mean() == pytest.approx(scored.applied.mean(), abs=0.02)


def test_predictions_on_edge_case_data_are_valid_probabilities(spark, odd_folder):
    for query in (queries.click_rate_model, queries.application_model):
        rows = query(spark, odd_folder).collect()
        assert rows and all(0 <= row[-1] <= 1 for row in rows)


def test_unseen_and_null_levels_fall_back_to_global_rate(spark):
    training_df = make_df(
        spark,
        [event("a", job_id=1, clicks=10)] * 50 + [event("b", job_id=2, clicks=90)] * 50,
    )
    model = rates.RateModel.fit(
        training_df, "clicks", "impressions", [[["job_id"]]], prior_events=50
    )
    unlabeled_df = make_df(
        spark, [event("new", job_id=job, clicks=None) for job in (1, 2, 3, None)]
    )
    assert_rows_equal(
        model.apply(unlabeled_df).select("job_id", "rate"),
        [(1, 0.03), (2, 0.07), (3, 0.05), (None, 0.05)],
    )


def test_reloaded_model_gives_same_scores_without_label_column(
    spark, odd_folder, tmp_path
):
    events_df = read_tracking(spark, odd_folder)
    model = rates.ApplicationModel.fit(events_df)
    model.save(spark, str(tmp_path / "model"))
    loaded_model = rates.ApplicationModel.load(spark, str(tmp_path / "model"))
    assert_rows_equal(
        loaded_model.apply(events_df.drop("apply_count")),
        model.apply(events_df).drop("apply_count"),
    )


def reference_fit(events):
    valid_events = events.dropna(subset=["publisher_id", "campaign_id"]).query(
        "clicks > 0 and apply_count >= 0"
    )
    rows = valid_events.to_dict("records")

    def sum_by(key, value_fn):
        sums = Counter()
        for row in rows:
            sums[row[key]] += value_fn(row)
        return sums

    def fit_effects(key, fixed_key, fixed_effects):
        applies = sum_by(key, lambda row: row["apply_count"])
        exposures = sum_by(
            key, lambda row: row["clicks"] * fixed_effects[row[fixed_key]]
        )
        return {
            level: applies[level] / exposure if exposure else 0.0
            for level, exposure in exposures.items()
        }

    effects = {row["publisher_id"]: 1.0 for row in rows}
    for _ in range(10):
        effects = fit_effects(
            "publisher_id",
            "campaign_id",
            fit_effects("campaign_id", "publisher_id", effects),
        )
    clicks = sum_by("publisher_id", lambda row: row["clicks"])
    applies = sum_by("publisher_id", lambda row: row["apply_count"])
    return [
        (key, clicks[key], applies[key], applies[key] / clicks[key], effects[key])
        for key in effects
    ]


def test_publisher_effects_match_reference_fit(spark, odd_folder):
    for data_dir in (get_data_dir("sf0.01"), odd_folder):
        assert_rows_equal(
            queries.publisher_adjusted_effects(spark, data_dir),
            reference_fit(read_tracking_pandas(data_dir)),
        )


def test_publisher_effects_match_reference_fit_above_broadcast_threshold(
    spark, odd_folder
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        effects_df = queries.publisher_adjusted_effects(spark, odd_folder)
    assert_rows_equal(effects_df, reference_fit(read_tracking_pandas(odd_folder)))


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark):
    events = (
        read_tracking_pandas(get_data_dir("sf0.01"))
        .dropna(subset=["publisher_id", "ts"])
        .query("clicks >= 0")
    )
    hourly_clicks = events.groupby(
        ["publisher_id", events.ts.dt.floor("h")]
    ).clicks.sum()
    history = events[
        (events.ts >= LAST_WEEK_START - timedelta(weeks=7))
        & (events.ts < LAST_WEEK_START)
    ]
    result = to_pandas(queries.hourly_click_forecast(spark, get_data_dir("sf0.01")))

    def get_clicks(hours):
        return hourly_clicks.reindex(
            pd.MultiIndex.from_arrays([result.publisher_id, hours]), fill_value=0
        ).to_numpy(float)

    def sse(predicted):
        return ((predicted - result.actual_clicks) ** 2).sum()

    assert len(result) == 168 * history.publisher_id.nunique()
    assert sse(get_clicks(result.hour_start)) == 0
    mean_baseline = result.publisher_id.map(
        history.groupby("publisher_id").clicks.sum() / (7 * 168)
    )
    assert sse(result.forecast_clicks) < min(
        sse(mean_baseline), sse(get_clicks(result.hour_start - timedelta(weeks=1)))
    )


def test_forecast_has_no_leakage_from_target_week(spark, odd_folder):
    events_df = read_tracking(spark, odd_folder)
    with_target_week, without_target_week = (
        forecast.forecast_week(input_df, LAST_WEEK_START)
        .drop("actual_clicks")
        .collect()
        for input_df in (
            events_df,
            events_df.where(col("ts") < timestamp_ntz_literal(LAST_WEEK_START)),
        )
    )
    assert with_target_week and all(
        0 <= row.forecast_clicks < math.inf for row in with_target_week
    )
    assert_rows_equal(with_target_week, without_target_week)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, scale):
    events = read_tracking_pandas(get_data_dir(scale)).query(
        "0 <= apply_count <= clicks <= impressions and cost >= 0"
    )
    sums = (
        events.groupby("campaign_id")[["impressions", "clicks", "apply_count", "cost"]]
        .sum()
        .query("clicks >= 100")
    )
    result = to_pandas(queries.campaign_segments(spark, get_data_dir(scale)))
    profiles = [
        sums.index,
        sums.clicks / sums.impressions,
        sums.apply_count / sums.clicks,
        sums.cost / sums.clicks,
    ]
    np.testing.assert_allclose(
        result.sort_values("campaign_id").iloc[:, :4],
        np.array(profiles, float).T,
        rtol=1e-12,
    )

    features = result[list(segments.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result.segment).mean()
    sq_distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.5 * (standardized**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("clicks", "segment_count"),
    [([100], 1), ([100, 100, 100], 1), ([100, 100, 900], 2)],
)
def test_segmentation_handles_few_or_identical_campaigns(spark, clicks, segment_count):
    rows = [
        event("a", campaign_id=campaign_id, clicks=count)
        for campaign_id, count in enumerate(clicks)
    ]
    ineligible_rows = [
        event("small", campaign_id=8, clicks=99),
        event("corrupt", campaign_id=9, clicks=500, cost=NAN),
    ]
    result = segments.segment_campaigns(
        make_df(spark, rows + ineligible_rows)
    ).collect()
    assert (len(result), len({row.segment for row in result})) == (
        len(clicks),
        segment_count,
    )


def test_assigns_one_segment_per_campaign_on_edge_case_data(spark, odd_folder):
    rows = queries.campaign_segments(spark, odd_folder).collect()
    assert len({row.campaign_id for row in rows} - {None}) == len(rows)
    assert {row.segment for row in rows} == {0, 1, 2, 3, 4}


def test_recommends_only_unused_publishers_in_score_order_on_edge_case_data(
    spark, odd_folder
):
    training, _ = split(
        read_tracking_pandas(odd_folder).dropna(subset=["campaign_id", "publisher_id"])
    )
    rows = (
        queries.publisher_recommendations(spark, odd_folder).orderBy("place").collect()
    )
    for campaign, used in training.groupby("campaign_id").publisher_id:
        unused = set(training.publisher_id) - set(used)
        recommended = [row for row in rows if row.campaign_id == campaign]
        assert [row.place for row in recommended] == list(
            range(1, min(len(unused), 5) + 1)
        )
        assert len({row.publisher_id for row in recommended} & unused) == len(
            recommended
        )
        assert recommended == sorted(recommended, key=lambda row: -row.score)


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    training, holdout = split(
        read_tracking_pandas(get_data_dir("sf0.1")).dropna(
            subset=["campaign_id", "publisher_id"]
        )
    )
    holdout_pairs = set(zip(holdout.campaign_id, holdout.publisher_id, strict=True))
    campaign_counts = training.groupby("publisher_id").campaign_id.nunique()
    popular_publishers = list(
        campaign_counts.sort_values(ascending=False, kind="stable").index
    )
    baseline_pairs = {
        (campaign, publisher)
        for campaign, used in training.groupby("campaign_id")
        .publisher_id.agg(frozenset)
        .items()
        for publisher in [
            candidate for candidate in popular_publishers if candidate not in used
        ][:5]
    }
    rows = queries.publisher_recommendations(spark, get_data_dir("sf0.1")).collect()
    recommended_pairs = {(row.campaign_id, row.publisher_id) for row in rows}
    assert len(recommended_pairs) == len(rows) == len(baseline_pairs)
    assert len(recommended_pairs & holdout_pairs) >= 1.15 * len(
        baseline_pairs & holdout_pairs
    )


def test_candidate_pruning_matches_brute_force_scoring(spark):
    rng = random.Random(2)
    used = {
        campaign: set(rng.sample(range(30), rng.choice([1, 2, 3, 5])))
        for campaign in range(60)
    }
    used |= {60: set(range(30)), 61: set(range(27))}
    industry = {
        campaign: rng.choice([None, "a", "b", "c", "d"]) if campaign < 60 else "e"
        for campaign in used
    }
    expected = []
    for campaign in used:
        peers = [used[other] for other in used if industry[other] == industry[campaign]]
        support = {
            publisher: sum(publisher in publishers for publishers in used.values())
            * 20.0
            / len(used)
            + sum(publisher in publishers for publishers in peers)
            for publisher in range(30)
            if publisher not in used[campaign]
        }
        top_k = sorted(support, key=support.get, reverse=True)[:5]
        expected += [
            (campaign, rank, publisher, support[publisher] / (len(peers) + 20))
            for rank, publisher in enumerate(top_k, 1)
        ]

    rows = [
        event("e", campaign_id=key, publisher_id=publisher, industry=industry[key])
        for key in used
        for publisher in used[key]
    ]
    assert_rows_equal(
        recommendations.recommend_publishers(make_df(spark, rows)), expected
    )


def test_reallocation_preserves_campaign_totals_and_respects_bounds(spark, odd_folder):
    for data_dir in (get_data_dir("sf0.01"), odd_folder):
        plan = to_pandas(queries.budget_reallocation(spark, data_dir))
        campaign_totals = plan.groupby("campaign_id")[
            ["current_cost", "proposed_cost", "expected_gain"]
        ].sum()
        np.testing.assert_allclose(
            campaign_totals.proposed_cost, campaign_totals.current_cost, rtol=1e-9
        )
        assert (
            (plan.proposed_cost / plan.current_cost)
            .between(0.7 - 1e-9, 1.3 + 1e-9)
            .all()
        )
        assert (
            plan.expected_gain.notna().all()
            and (campaign_totals.expected_gain >= -1e-9).all()
        )


def test_reallocation_favors_higher_yield_and_skips_unlisted_publishers(spark):
    rows = [
        event("e", publisher_id=publisher, apply_count=applies)
        for publisher, applies in {1: 5, 2: 50, 3: 90}.items()
    ]
    publishers_df = make_df(
        spark, [{"publisher_id": 1}, {"publisher_id": 2}], PUBLISHER_SCHEMA
    )
    plan_df = budget.reallocate_budgets(make_df(spark, rows), publishers_df)
    assert_rows_equal(
        plan_df.select("publisher_id", "proposed_cost"),
        [(1, 70.0), (2, 130.0), (3, 100.0)],
    )


def test_reallocation_improves_yield_on_holdout(spark):
    data_dir = get_data_dir("sf0.1")
    keys = ["campaign_id", "publisher_id"]
    training_df = read_tracking(spark, data_dir).where(
        col("ts") < timestamp_ntz_literal(LAST_TWO_WEEKS_START)
    )
    plan = to_pandas(
        budget.reallocate_budgets(
            training_df, read_table(spark, data_dir, "publishers")
        )
    )
    _, holdout = split(
        read_tracking_pandas(data_dir).query("cost > 0 and apply_count >= 0")
    )
    outcome = plan.merge(holdout.groupby(keys)[["apply_count", "cost"]].sum(), on=keys)
    holdout_yield = outcome.apply_count / outcome.cost
    before, after = (
        np.average(holdout_yield, weights=outcome[name])
        for name in ("current_cost", "proposed_cost")
    )
    assert after > 1.05 * before


def test_flags_invalid_traffic_against_per_publisher_baseline(spark):
    rng = random.Random(4)

    def make_click_event(event_id, publisher, clicks, **overrides):
        defaults = {
            "impressions": 10_000,
            "apply_count": clicks // 10,
            "cost": 2.0 * clicks,
        }
        return event(
            event_id, publisher_id=publisher, clicks=clicks, **defaults | overrides
        )

    baselines = [(1, 300), (2, 3000)] * 300
    valid = [
        make_click_event("honest", publisher, int(mean * rng.uniform(0.7, 1.3)))
        for publisher, mean in baselines
    ]
    benign = [
        {"event_id": "empty"},
        make_click_event("refund", 1, -300),
        make_click_event("corrupt cost", 1, 300, cost=NAN),
    ]
    # Synthetic invalid traffic. Each event_id is the reason the event should be flagged with.
    invalid = [
        make_click_event("too_many_clicks", 1, 3000),
        make_click_event("too_few_applications", 1, 300, apply_count=0),
        make_click_event("too_many_applications", 1, 300, apply_count=290),
        make_click_event("overpriced_clicks", 1, 300, cost=9000.0),
        {
            "event_id": "impossible_counts",
            "publisher_id": 2,
            "impressions": 5,
            "clicks": 6,
        },
    ]
    scores_df = traffic.score_traffic(make_df(spark, valid + benign + invalid))
    assert_rows_equal(
        scores_df.where("suspicious").select("event_id", "reason"),
        [(row["event_id"],) * 2 for row in invalid],
    )


def test_flags_elevated_click_rate_only_when_sustained_all_day(spark):
    baseline_rows = [event("usual", clicks=clicks) for clicks in range(40, 61)] * 20
    # A synthetic burst, plus a single event with the same metrics on a normal day.
    elevated = {"clicks": 90, "apply_count": 9, "cost": 180.0}
    rows = [
        *baseline_rows,
        event("lone", **elevated),
        *[event("burst", ts=LAST_WEEK_START, **elevated)] * 40,
    ]
    assert_rows_equal(
        traffic.score_traffic(make_df(spark, rows))
        .where("suspicious")
        .select("event_id"),
        [("burst",)] * 40,
    )


def test_every_event_gets_finite_score_and_flag_rate_is_low(spark, odd_folder):
    for data_dir, max_flag_rate in ((get_data_dir("sf0.01"), 0.05), (odd_folder, 0.2)):
        scores = to_pandas(queries.suspicious_traffic_scores(spark, data_dir))
        assert sorted(scores.event_id) == sorted(
            read_tracking_pandas(data_dir).event_id
        )
        assert (
            np.isfinite(scores.score).all()
            and 0 < scores.suspicious.mean() < max_flag_rate
        )


def test_thresholds_are_evaluated_against_majority_vote_labels(spark):
    score_rows = [
        ("a", 0.9, 1.0),
        ("b", 1.0, 2.0),
        ("c", 7.0, 4.0),
        ("tied", 2.0, 8.0),
        ("unseen", 2.0, None),
    ]
    verdicts = {
        "a": ["invalid"],
        "b": ["valid", "unclear"],
        "c": ["invalid", "valid", "invalid", None],
    }
    verdicts |= {"tied": ["valid", "invalid"], "unknown": ["invalid"]}
    scores_df = spark.createDataFrame(
        score_rows, "event_id string, score double, cost double"
    )
    review_rows = [
        (event_id, verdict) for event_id in verdicts for verdict in verdicts[event_id]
    ]
    reviews_df = spark.createDataFrame(review_rows, ["event_id", "verdict"])
    expected = [
        (0, 5, 15.0, 2, 1, 2 / 3, 1.0),
        (1, 4, 14.0, 1, 1, 0.5, 0.5),
        (2, 3, 12.0, 1, 0, 1.0, 0.5),
    ]
    assert_rows_equal(
        traffic.evaluate_thresholds(scores_df, reviews_df, highest=2), expected
    )


def test_precision_of_flagged_events_far_exceeds_base_rate(spark):
    rows = {
        row.threshold: row
        for row in queries.traffic_threshold_tradeoff(
            spark, get_data_dir("sf0.01")
        ).collect()
    }
    assert rows[4].precision > 3 * rows[0].precision
