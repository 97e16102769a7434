"""Estimate publisher effects on the application rate, controlling for campaign mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adtally.functions.metrics import all_not_null, safe_divide
from adtally.functions.totals import sum_columns, traffic_totals
from adtally.session import cached, materialize


def fit_adjusted_effects(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit applications = clicks x campaign rate x publisher effect by iterative proportional fitting.

    Events are aggregated to one row per campaign and publisher, then repartitioned by campaign once.
    Each iteration materializes its effects, so as long as that table is small enough for Spark to broadcast,
    an iteration only shuffles per-publisher sums.
    """
    is_valid = (
        all_not_null("publisher_id", "campaign_id")
        & (col("clicks") > 0)
        & (col("apply_count") >= 0)
    )
    placements = materialize(
        events.filter(is_valid)
        .groupBy("campaign_id", "publisher_id")
        .agg(*traffic_totals("clicks", "applies"))
    )
    # Caching fixes the partitioning, so reuse the partition count that AQE chose when writing the placements.
    num_partitions = max(len(placements.inputFiles()), 1)
    with cached(
        placements.repartition(num_partitions, "campaign_id").sortWithinPartitions(
            "campaign_id"
        )
    ) as by_campaign:
        fitted = _run_ipf_iteration(by_campaign.withColumn("effect", lit(1.0)))
        for _ in range(iterations - 1):
            fitted = _run_ipf_iteration(
                by_campaign.join(
                    fitted.select("publisher_id", "effect"), "publisher_id"
                )
            )
    return fitted.select(
        "publisher_id",
        "clicks",
        "applies",
        safe_divide("applies", "clicks").alias("raw_rate"),
        "effect",
    )


def _run_ipf_iteration(placements: DataFrame) -> DataFrame:
    """Estimate campaign rates from the current publisher effects, then update the effects from those rates."""
    clicks = col("clicks")
    campaign_window = Window.partitionBy("campaign_id")
    rate = safe_divide(
        F.sum("applies").over(campaign_window),
        F.sum(clicks * col("effect")).over(campaign_window),
    )
    effect = safe_divide(F.sum("applies"), F.sum(clicks * col("rate")))
    by_publisher = placements.withColumn("rate", rate).groupBy("publisher_id")
    return materialize(
        by_publisher.agg(*sum_columns("clicks", "applies"), effect.alias("effect"))
    )
