"""Compute anomaly scores for events to detect invalid traffic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    when,
)

from adtally.functions.metrics import finite_or_null, safe_divide
from adtally.functions.times import utc_date
from adtally.functions.totals import coalesce_zero, sum_columns
from adtally.operators.joins import null_safe_join
from adtally.session import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Signals are on a log scale, so this floors each publisher's spread at about 15%.
_MIN_SPREAD = 0.15
# Event count at which a publisher's overall or daily statistics get a shrinkage weight of 0.5.
_PRIOR_EVENTS = 10


def score_traffic(events: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each event's anomaly ``score``, whether it reaches ``threshold``, and if so the main ``reason``.

    A publisher's baseline is the median and spread of three log ratios, which are robust to the invalid
    traffic itself. The score is the distance from that baseline in standard deviations, counting only
    directions that someone could profit from. Invalid traffic comes in bursts, so a high daily click rate
    for the publisher also contributes. Impossible counts are always flagged. Refunds and missing
    values do not contribute to the score.
    """
    signals = events.withColumns({**_signal_columns(), "day": utc_date("ts")})
    daily_stats = signals.groupBy("publisher_id", "day").agg(
        avg("click_rate").alias("day_click_rate"),
        count("click_rate").alias("day_events"),
    )
    impressions, clicks, applies = map(
        _non_negative_or_null, ("impressions", "clicks", "apply_count")
    )
    component_scores = {
        "too_many_clicks": _z_score("click_rate"),
        "click_burst": _z_score("click_rate", "day_click_rate")
        * _shrinkage_weight("day_events"),
        "too_few_applications": -_z_score("apply_rate"),
        "too_many_applications": _z_score("apply_rate"),
        "overpriced_clicks": _z_score("click_price"),
        "impossible_counts": when(
            (clicks > impressions) | (applies > clicks), threshold
        ),
    }
    top_component = greatest(
        *[
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in component_scores
        ]
    )
    is_suspicious = col("score") >= threshold
    return (
        null_safe_join(
            signals,
            materialize(_compute_publisher_baselines(signals)),
            ["publisher_id"],
        )
        .join(materialize(daily_stats), ["publisher_id", "day"], "left")
        .withColumns(
            {
                name: greatest(score, lit(0.0))
                for name, score in component_scores.items()
            }
        )
        .withColumn(
            "score", sqrt(sum(col(name) * col(name) for name in component_scores))
        )
        .withColumns(
            {
                "suspicious": is_suspicious,
                "reason": when(is_suspicious, top_component["name"]),
            }
        )
        .select("event_id", "publisher_id", "cost", "score", "suspicious", "reason")
    )


def evaluate_thresholds(
    scores: DataFrame, reviews: DataFrame, highest: int = 10
) -> DataFrame:
    """Return flagged totals, precision and recall for each integer threshold up to ``highest`` that flags an event.

    An event's label is the majority vote of its ``valid`` and ``invalid`` reviews; ties are unlabelled.
    ``precision`` and ``recall`` cover labelled events only. That sample is biased, since complaints
    trigger reviews, so use the metrics to compare thresholds and not as rates for all traffic.
    """
    vote = when(col("verdict") == "invalid", 1).when(col("verdict") == "valid", -1)
    scores_with_votes = scores.join(
        reviews.groupBy("event_id").agg(F.sum(vote).alias("votes")), "event_id", "left"
    )
    score_bins = scores_with_votes.groupBy(
        floor(least("score", lit(highest))).cast("int").alias("band")
    ).agg(
        count("*").alias("event_count"),
        F.sum(finite_or_null("cost")).alias("cost"),
        count_if(col("votes") > 0).alias("invalid"),
        count_if(col("votes") < 0).alias("valid"),
    )
    by_threshold = score_bins.withColumn(
        "threshold", explode(sequence(lit(0), "band"))
    ).groupBy("threshold")
    # The unpartitioned window has only one row per threshold. The lowest flags every event, so the max is the total.
    total_invalid = F.max("invalid").over(Window.partitionBy())
    return by_threshold.agg(
        *sum_columns("event_count", "cost", "invalid", "valid")
    ).withColumns(
        {
            "precision": safe_divide("invalid", expr("invalid + valid"), None),
            "recall": safe_divide("invalid", total_invalid, None),
        }
    )


def _compute_publisher_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's centre and spread per publisher, shrinking small samples towards the median publisher."""
    publisher_stats = materialize(
        signals.groupBy("publisher_id").agg(
            *[agg for name in _signal_columns() for agg in _baseline_aggregates(name)]
        )
    )
    weights = {
        f"{name}_{stat}": _shrinkage_weight(f"{name}_events")
        for name in _signal_columns()
        for stat in ("centre", "spread")
    }
    medians = publisher_stats.agg(
        *[coalesce_zero(percentile_approx(name, 0.5)).alias(name) for name in weights]
    ).first()
    smoothed_stats = {
        name: weight * coalesce_zero(name) + (1 - weight) * medians[name]
        for name, weight in weights.items()
    }
    return publisher_stats.withColumns(smoothed_stats).select(
        "publisher_id", *smoothed_stats
    )


def _z_score(signal: str, value_column: str | None = None) -> Column:
    """Return the z-score of the signal, or of ``value_column`` if given, against the signal's baseline."""
    return (col(value_column or signal) - col(f"{signal}_centre")) / greatest(
        f"{signal}_spread", lit(_MIN_SPREAD)
    )


def _shrinkage_weight(count_column: str) -> Column:
    return coalesce_zero(count_column) / (coalesce_zero(count_column) + _PRIOR_EVENTS)


def _non_negative_or_null(name: str) -> Column:
    value = finite_or_null(col(name).cast("double"))
    return when(value >= 0, value)


def _signal_columns() -> dict[str, Column]:
    """Build the log ratios. Pseudocounts (1 click per 25 impressions, 1 application per 8 clicks) smooth low counts."""
    impressions, clicks, applies, cost = map(
        _non_negative_or_null, ("impressions", "clicks", "apply_count", "cost")
    )
    return {
        "click_rate": log((clicks + 1) / (impressions + 25)),
        "apply_rate": log((applies + 1) / (clicks + 8)),
        "click_price": when(
            cost > 0, log(cost / when(clicks < 1, 1.0).otherwise(clicks))
        ),
    }


def _baseline_aggregates(signal: str) -> list[Column]:
    quartiles = percentile_approx(signal, [0.25, 0.5, 0.75], 500)
    return [
        count(signal).alias(f"{signal}_events"),
        quartiles[1].alias(f"{signal}_centre"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias(f"{signal}_spread"),
    ]
