"""Cluster campaigns into segments with similar performance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from adtally.functions.metrics import all_not_null, finite_or_null, safe_divide
from adtally.functions.totals import coalesce_zero, traffic_totals
from adtally.session import materialize

FEATURES = ("ctr", "apply_rate", "cpc")


def segment_campaigns(
    events: DataFrame, num_segments: int = 5, min_clicks: int = 100, seed: int = 0
) -> DataFrame:
    """Cluster campaigns with k-means on standardised click-through rate, application rate and cost per click.

    Events with an inconsistent funnel are excluded, as are campaigns with fewer than ``min_clicks`` clicks.
    """
    clicks = col("clicks")
    is_consistent = (
        col("apply_count").between(0, clicks)
        & (clicks <= col("impressions"))
        & (finite_or_null("cost") >= 0)
    )
    profiles = materialize(
        events.filter(all_not_null("campaign_id") & is_consistent)
        .groupBy("campaign_id")
        .agg(*traffic_totals())
        .filter(clicks >= min_clicks)
        .select(
            "campaign_id",
            safe_divide("clicks", "impressions").alias("ctr"),
            safe_divide("applies", "clicks").alias("apply_rate"),
            safe_divide("cost", "clicks").alias("cpc"),
        )
    )
    feature_stats = profiles.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ]
    ).first()
    scaled_features = [
        coalesce_zero(finite_or_null(safe_divide(col(name) - mean, lit(stddev))))
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, feature_stats, strict=True
        )
        if has_variance
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
