"""Run the models on the tables in a data directory. Predictions are made for a holdout period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.functions.metrics import has_plausible_clicks
from adtally.functions.times import timestamp_ntz_literal
from adtally.models import (
    budget,
    effects,
    forecast,
    rates,
    recommendations,
    segments,
    traffic,
)
from adtally.period import TWO_WEEKS, PERIOD_END, WEEK
from adtally.sources.readers import read_table, read_tracking


def click_rate_model(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Predict the click-through rate of each ad event in the last two weeks, training on earlier events."""
    train_df, test_df = _train_test_split(
        read_tracking(spark, data_dir), as_of - TWO_WEEKS
    )
    scored = rates.predict_click_rates(
        rates.fit_click_rates(train_df), test_df.filter(has_plausible_clicks())
    )
    return scored.select("event_id", "impressions", "clicks", "predicted_ctr")


def application_model(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return the predicted application probability and actual outcome of each clicked event in the last two weeks."""
    train_df, test_df = _train_test_split(
        read_tracking(spark, data_dir), as_of - TWO_WEEKS
    )
    scored = rates.ApplicationModel.fit(train_df).apply(
        test_df.filter(rates.has_known_outcome())
    )
    return scored.select(
        "event_id", (col("apply_count") > 0).alias("applied"), "probability"
    )


def hourly_click_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return each publisher's forecast and actual clicks for every hour of the last week."""
    return forecast.forecast_week(read_tracking(spark, data_dir), as_of - WEEK)


def publisher_recommendations(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Recommend five publishers per campaign, using only the data available two weeks before ``as_of``."""
    train_df, _ = _train_test_split(read_tracking(spark, data_dir), as_of - TWO_WEEKS)
    return recommendations.recommend_publishers(train_df)


def publisher_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's effect on applications per click, controlling for campaign mix."""
    return effects.fit_adjusted_effects(read_tracking(spark, data_dir))


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into five segments by click-through rate, application rate and cost per click."""
    return segments.segment_campaigns(read_tracking(spark, data_dir))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each campaign's spend across publishers to increase applications at the same total cost."""
    publishers = read_table(spark, data_dir, "publishers")
    return budget.reallocate_budgets(read_tracking(spark, data_dir), publishers)


def suspicious_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event by its deviation from the publisher's baseline on signals of invalid traffic."""
    return traffic.score_traffic(read_tracking(spark, data_dir))


def traffic_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events and spend flagged at each traffic score threshold, evaluated against manual reviews."""
    scores = traffic.score_traffic(read_tracking(spark, data_dir))
    return traffic.evaluate_thresholds(
        scores, read_table(spark, data_dir, "traffic_reviews")
    )


def _train_test_split(
    events: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split events into those before ``cutoff`` and those at or after it. Events with a null ``ts`` are dropped."""
    is_before_cutoff = col("ts") < timestamp_ntz_literal(cutoff)
    return events.filter(is_before_cutoff), events.filter(~is_before_cutoff)
