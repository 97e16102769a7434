"""Find heavy hitters (keys with a large share of the total weight) without shuffling all keys.

Uses the weighted Misra-Gries summary; see Agarwal et al., "Mergeable Summaries" (PODS 2012).
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adtally.functions.totals import total


def find_heavy_hitters(
    df: DataFrame,
    keys: Sequence[str],
    weight_column: str,
    min_share: float,
    error: float,
) -> DataFrame:
    """Return keys with at least ``min_share`` of the total weight, with their ``estimate`` and the exact ``total``.

    Keys must be non-null and weights must be positive integers. Estimates never overcount, and undercount
    by less than ``error`` times the total. Keys up to ``error`` below ``min_share`` may also be returned.
    Each task emits at most ``1 / error`` counters.
    """
    capacity = math.ceil(1 / error)
    keys = list(keys)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = []
        for batch in batches:
            grouped = pa.Table.from_batches([*counters, batch]).group_by(
                keys, use_threads=False
            )
            merged = grouped.aggregate([("estimate", "sum")])
            weights = merged.column("estimate_sum").to_numpy()
            if len(weights) > capacity:
                weights = weights - np.partition(weights, -capacity - 1)[-capacity - 1]
            positive_counters = (
                merged.select(keys)
                .append_column("estimate", pa.array(weights))
                .filter(weights > 0)
            )
            counters = positive_counters.cast(batch.schema).to_batches()
        yield from counters

    (grand_total,) = df.agg(total(weight_column)).first()
    weighted = df.select(*keys, col(weight_column).cast("bigint").alias("estimate"))
    return (
        weighted.mapInArrow(summarise_partition, weighted.schema)
        .groupBy(*keys)
        .agg(F.sum("estimate").alias("estimate"))
        .filter(col("estimate") >= (min_share - error) * grand_total)
        .withColumn("total", lit(grand_total).cast("bigint"))
    )
