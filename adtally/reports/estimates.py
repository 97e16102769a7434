"""Approximate metrics from mergeable sketches, for queries whose exact result would need a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from adtally.functions.metrics import all_not_null
from adtally.functions.times import seconds_between, week_start
from adtally.operators.frequent import find_heavy_hitters
from adtally.plans.upserts import upsert
from adtally.sources.warehouse import Warehouse

JOB_SKETCHES_TABLE = "active_job_sketches"

# 2**14 registers take about 8 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14
# Percentiles have a relative rank error of at most 1 / 2000.
_PERCENTILE_ACCURACY = 2000


def update_job_sketches(warehouse: Warehouse, batch_id: str, events: DataFrame) -> bool:
    """Merge a batch into the stored HyperLogLog sketches of job IDs per publisher and week."""
    sketches_df = (
        events.filter(all_not_null("publisher_id", "job_id", "ts"))
        .groupBy("publisher_id", week_start("ts").alias("week_start"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("job_id", _SKETCH_BITS).alias("jobs"),
        )
    )
    keys = ["publisher_id", "week_start"]
    rules = {"jobs": "hll_union({old}, {new})"}
    return upsert(
        warehouse,
        JOB_SKETCHES_TABLE,
        batch_id,
        sketches_df,
        keys,
        ["event_count"],
        rules=rules,
    )


def active_jobs(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct jobs per publisher and week. Rows with a null ``week_start`` cover all weeks."""
    estimate = hll_sketch_estimate(hll_union_agg("jobs"))
    return (
        warehouse.read(JOB_SKETCHES_TABLE)
        .groupingSets(
            [["publisher_id", "week_start"], ["publisher_id"]],
            "publisher_id",
            "week_start",
        )
        .agg(F.sum("event_count").alias("event_count"), estimate.alias("job_estimate"))
    )


def arrival_lag(events: DataFrame) -> DataFrame:
    """Return each publisher's ingestion lag in seconds: exact min and max, and approximate percentiles."""
    percentiles = (50, 95, 99)
    lag_quantiles = percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        events.filter(all_not_null("ts"))
        .withColumn("lag", seconds_between("ts", "written_at"))
        .groupBy("publisher_id")
        .agg(
            count("*").alias("event_count"),
            F.min("lag").alias("min_lag"),
            *[
                lag_quantiles[index].alias(f"lag_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
            F.max("lag").alias("max_lag"),
        )
    )


def heavy_hitter_placements(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find job and publisher pairs with at least ``min_share`` of all clicks, to within ``min_share / 4``."""
    keys = ["job_id", "publisher_id"]
    clicks_df = events.filter(all_not_null(*keys) & (col("clicks") > 0))
    heavy_hitters_df = find_heavy_hitters(
        clicks_df, keys, "clicks", min_share, error=min_share / 4
    )
    return heavy_hitters_df.withColumnsRenamed(
        {"estimate": "click_estimate", "total": "total_clicks"}
    )
