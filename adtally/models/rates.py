"""Predict clicks from impressions, and applications from clicks."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul
from typing import Self

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    floor,
    greatest,
    least,
    lit,
)

from adtally.functions.metrics import all_not_null, has_plausible_clicks, safe_divide
from adtally.session import materialize
from adtally.sources.files import HadoopFileSystem

Factor = Sequence[str]

# Ordered from coarse to fine, so that a new job falls back to its campaign, and a new campaign to its industry.
_CONTEXT_FACTORS = (["publisher_id"], ["device"], ["industry"])
_AD_FACTORS = (["campaign_id"], ["job_id"])
CLICK_FACTOR_TIERS = ((*_CONTEXT_FACTORS, ["publisher_id", "bid"]), _AD_FACTORS)
APPLICATION_FACTOR_TIERS = (_CONTEXT_FACTORS, _AD_FACTORS)


@dataclass(frozen=True)
class RateModel:
    """Multiplicative model of an overall rate times one effect per factor. Unseen levels have an effect of 1."""

    overall: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        successes_column: str,
        trials_column: str,
        tiers: Sequence[Sequence[Factor]],
        prior_events: float = 5.0,
    ) -> Self:
        """Fit the factors sequentially, each on the residuals of the previous ones.

        An effect is a level's ratio of observed to expected successes, shrunk towards 1 as if the level had
        ``prior_events`` more events of average size. Each tier of factors scans the events once and
        aggregates them by combination of levels. Effects are kept in DataFrames because there is one per job.
        """
        observed = F.sum(successes_column)
        overall_rate, mean_successes = events.agg(
            safe_divide(observed, F.sum(trials_column)),
            safe_divide(observed, count("*")),
        ).first()
        prior = prior_events * mean_successes
        expected = F.sum(col(trials_column) * col("rate"))
        effect = safe_divide(observed + prior, expected + prior, otherwise=1.0).alias(
            "effect"
        )

        model = cls(overall_rate)
        for factors in tiers:
            group_columns = dict.fromkeys(name for factor in factors for name in factor)
            # After aggregation, the trials column holds the successes expected by the earlier tiers.
            aggregates = [
                observed.alias(successes_column),
                expected.alias(trials_column),
            ]
            tier_totals = materialize(
                model.apply(events).groupBy(*group_columns).agg(*aggregates)
            )
            tier_model = cls(1.0)
            for factor in factors:
                level_effects = (
                    tier_model.apply(tier_totals.filter(all_not_null(*factor)))
                    .groupBy(*factor)
                    .agg(effect)
                )
                tier_model = cls(
                    1.0, (*tier_model.effects, (factor, materialize(level_effects)))
                )
            model = cls(overall_rate, model.effects + tier_model.effects)
        return model

    def apply(self, events: DataFrame) -> DataFrame:
        """Add the predicted ``rate`` column."""
        joined, terms = events, [lit(self.overall)]
        for index, (factor, level_effects) in enumerate(self.effects):
            joined = joined.join(
                level_effects.withColumnRenamed("effect", f"effect_{index}"),
                list(factor),
                "left",
            )
            terms.append(coalesce(f"effect_{index}", lit(1.0)))
        return joined.select(*events.columns, reduce(mul, terms).alias("rate"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partial save cannot be loaded."""
        for index, (_, level_effects) in enumerate(self.effects):
            level_effects.write.parquet(f"{path}/effects-{index}")
        metadata = {
            "overall": self.overall,
            "factors": [factor for factor, _ in self.effects],
        }
        HadoopFileSystem(spark, path).publish_text(
            f"{path}/model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = json.loads(
            HadoopFileSystem(spark, path).read_text(f"{path}/model.json")
        )
        factors = enumerate(metadata["factors"])
        effects = tuple(
            (factor, spark.read.parquet(f"{path}/effects-{index}"))
            for index, factor in factors
        )
        return cls(metadata["overall"], effects)


def fit_click_rates(events: DataFrame) -> RateModel:
    """Fit a click-through rate model using only features that are known before an ad runs."""
    return RateModel.fit(
        events.filter(has_plausible_clicks()),
        "clicks",
        "impressions",
        CLICK_FACTOR_TIERS,
    )


def predict_click_rates(model: RateModel, ads: DataFrame) -> DataFrame:
    """Add a ``predicted_ctr`` column with values between 0 and 1."""
    return (
        model.apply(ads)
        .withColumn("predicted_ctr", least("rate", lit(1.0)))
        .drop("rate")
    )


def has_known_outcome() -> Column:
    """Return a predicate matching events that have clicks and a reported application count."""
    return (col("clicks") > 0) & (col("apply_count") >= 0)


@dataclass(frozen=True)
class ApplicationModel:
    """Model of the probability that an event's clicks lead to at least one application.

    The Poisson probability assumes independent clicks. Real clicks are not independent, so it is
    calibrated against the training outcomes with an isotonic regression over 100 probability bins.
    """

    rates: RateModel
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(cls, events: DataFrame, prior_events: float = 20.0) -> Self:
        """Fit on events with a known outcome. Bins with few events stay close to their Poisson probability."""
        training = events.filter(has_known_outcome())
        rate_model = RateModel.fit(
            training, "apply_count", "clicks", APPLICATION_FACTOR_TIERS
        )
        weight = count("*") + float(prior_events)
        smoothed_positive_rate = (
            count_if(col("apply_count") > 0) + prior_events * avg("chance")
        ) / weight
        bins = materialize(
            _with_poisson_probability(rate_model, training)
            .groupBy(floor(col("chance") * 100).alias("band"))
            .agg(
                avg("chance").alias("chance"),
                smoothed_positive_rate.alias("share"),
                weight.alias("weight"),
            )
            .drop("band")
        )
        # Zero clicks imply zero applications. This point anchors the curve, even when the training set is empty.
        origin = events.sparkSession.sql(
            "SELECT 0D AS chance, 0D AS share, 1D AS weight"
        )
        regression = IsotonicRegression(
            featuresCol="chance",
            labelCol="share",
            weightCol="weight",
            predictionCol="probability",
        )
        return cls(rate_model, regression.fit(bins.union(origin)))

    def apply(self, events: DataFrame) -> DataFrame:
        """Add the calibrated ``probability`` column. The event's own ``apply_count`` is not used."""
        return self.calibration.transform(
            _with_poisson_probability(self.rates, events)
        ).drop("chance")

    def save(self, spark: SparkSession, path: str) -> None:
        self.calibration.save(f"{path}/calibration")
        self.rates.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            RateModel.load(spark, path),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def _with_poisson_probability(rate_model: RateModel, events: DataFrame) -> DataFrame:
    expected_applies = col("rate") * greatest("clicks", lit(0))
    return (
        rate_model.apply(events)
        .withColumn("chance", -expm1(-expected_applies))
        .drop("rate")
    )
