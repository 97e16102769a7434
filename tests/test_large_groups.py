"""Test that the operators built for skewed keys return exact results and distribute work across tasks."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations_with_replacement, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from adtally.models.rates import RateModel
from adtally.operators import ordered
from adtally.operators.components import connected_components
from adtally.operators.cooccurrence import compute_cooccurrence_totals
from adtally.operators.enrich import with_job_attributes
from adtally.operators.frequent import find_heavy_hitters
from adtally.operators.joins import null_safe_join
from adtally.schemas import (
    BIGINT,
    DOUBLE,
    JOB_ATTRIBUTES,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from tests.odd_tables import INFINITY, NAN
from tests.support import assert_rows_equal, make_df, get_query_plan, settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS job_id", "md5(string(id)) AS tag"
    )


@pytest.mark.parametrize("keys", [[], ["group"], ["group", "label"], ["id"]])
def test_ordered_measures_match_native_window_functions(spark, keys):
    rng = random.Random(3)
    rows = [
        {
            "id": row_id,
            "group": rng.choice([None, 1, 1, rng.randrange(40)]),
            "ts": rng.choice(
                [None, datetime(2024, 1, 1) + timedelta(microseconds=rng.randrange(4))]
            ),
            "price": rng.choice([None, NAN, -INFINITY, -0.0, 0.0, 0.1]),
            "label": rng.choice([None, "", 'a"\\', "\U0001f600", "\uff5e"]),
            "amount": rng.choice([None, rng.randrange(-9, 99)]),
        }
        for row_id in range(900)
    ]
    df = make_df(
        spark,
        rows,
        build_schema(
            id=BIGINT,
            group=BIGINT,
            ts=TIMESTAMP_NTZ,
            price=DOUBLE,
            label=TEXT,
            amount=BIGINT,
        ),
    )
    order_cols = ["ts", "price", "label", "id"]
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    amount = coalesce("amount", lit(0))
    measure_pairs = {
        "position": (ordered.running_count(), row_number().over(window)),
        "so_far": (ordered.running_sum("amount"), F.sum(amount).over(window)),
        "overall": (
            ordered.group_sum("amount"),
            F.sum(amount).over(Window.partitionBy(*keys)),
        ),
        "before": (ordered.lag_value("amount"), lag("amount").over(window)),
        "after": (ordered.lead_value("amount"), lead("amount").over(window)),
    }
    measures, native_cols = (
        {name: pair[index] for name, pair in measure_pairs.items()} for index in (0, 1)
    )
    assert_rows_equal(
        ordered.with_ordered_measures(df, keys, order_cols, **measures),
        df.withColumns(native_cols),
    )


def test_skewed_group_is_sorted_across_partitions_despite_tied_timestamps(spark):
    skewed_df = make_skewed_df(spark).withColumn(
        "ts", expr("timestamp_ntz '2024-01-01 00:00:00.000001'")
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        numbered_df = ordered.with_ordered_measures(
            skewed_df, ["job_id"], ["ts", "tag"], position=ordered.running_count()
        )
        rows = numbered_df.select(
            "position", spark_partition_id().alias("task")
        ).collect()
    assert max(row.position for row in rows) == 20_000
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 10


def test_joins_split_skewed_partitions_when_broadcast_is_disabled(spark):
    skewed_df = make_skewed_df(spark)
    jobs_df = spark.range(60_000).select(
        *[col("id").alias(name) for name in ("job_id", *JOB_ATTRIBUTES)]
    )
    with settings(spark, SKEW_JOIN_CONF):
        for joined_df in (
            null_safe_join(skewed_df, skewed_df.groupBy("job_id").count(), ["job_id"]),
            with_job_attributes(skewed_df, jobs_df),
        ):
            assert joined_df.toArrow().num_rows == 60_000
            assert "skew=true" in get_query_plan(joined_df)


def test_rate_model_uses_skew_join_at_each_level(spark):
    count_exprs = ["1 AS clicks", "10 AS impressions"]
    events_df = make_skewed_df(spark).selectExpr(
        "*", "job_id DIV 2 AS campaign_id", *count_exprs
    )
    model = RateModel.fit(
        events_df, "clicks", "impressions", [(["campaign_id"], ["job_id"])]
    )
    with settings(spark, SKEW_JOIN_CONF):
        predictions_df = model.apply(events_df)
        assert predictions_df.toArrow()["rate"].to_pylist() == pytest.approx(
            [0.1] * 60_000
        )
        assert (
            len(
                re.findall(
                    r"^\(\d+\) SortMergeJoin\(skew=true\)",
                    get_query_plan(predictions_df),
                    re.MULTILINE,
                )
            )
            == 2
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(70)),
        *pairwise(rng.sample(range(100, 170), 70)),
        *[(299, leaf) for leaf in range(200, 299)],
        *[(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)],
        (500, 500),
        (1, 0),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=BIGINT, b=BIGINT)
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(connected_components(edges_df), expected)


@pytest.mark.parametrize("block_cells", [50, 1 << 21])
def test_cooccurrence_totals_match_brute_force_pairwise_sums(spark, block_cells):
    rng = random.Random(11)
    sizes = [25, *(rng.randrange(1, 6) for _ in range(80))]
    jobs = [
        {site: float(rng.randrange(-5, 50)) for site in rng.sample(range(-5, 20), size)}
        for size in sizes
    ]
    expected = defaultdict(Counter)
    for job in jobs:
        for a, b in combinations_with_replacement(sorted(job), 2):
            expected[a, b].update(shared=1, a=job[a], b=job[b])

    rows = [
        {"job": job_id, "site": site, "cost": job[site]}
        for job_id, job in enumerate(jobs)
        for site in job
    ]
    df = make_df(spark, rows, build_schema(job=BIGINT, site=BIGINT, cost=DOUBLE))
    totals_df = compute_cooccurrence_totals(df, "job", "site", ["cost"], block_cells)
    assert_rows_equal(
        totals_df,
        [
            (*pair, sums["shared"], sums["a"], sums["b"])
            for pair, sums in expected.items()
        ],
    )


def test_heavy_hitters_stay_within_error_bound_on_long_tail_data(spark):
    df = spark.range(0, 90_000, 1, 3).selectExpr(
        "IF(id % 4 = 0, -floor(log2(id + 1)), id) AS key", "1 + id % 7 AS weight"
    )
    exact_weights = dict(df.groupBy("key").sum("weight").collect())
    grand_total = sum(exact_weights.values())
    min_share = 0.02
    max_error = 0.005
    heavy_hitters = find_heavy_hitters(
        df, ["key"], "weight", min_share, max_error
    ).collect()

    expected_keys = {
        key
        for key, weight in exact_weights.items()
        if weight >= min_share * grand_total
    }
    assert expected_keys and expected_keys <= {row.key for row in heavy_hitters}
    for row in heavy_hitters:
        assert row.total == grand_total
        assert (
            max(exact_weights[row.key], min_share * grand_total)
            - max_error * grand_total
            <= row.estimate
            <= exact_weights[row.key]
        )
