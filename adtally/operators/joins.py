"""Join per-key aggregates back onto their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def null_safe_join(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the non-key columns of ``aggregates`` onto ``df``. Null keys match, and skewed partitions can be split.

    Adaptive query execution splits a skewed join partition only when both inputs come directly from a
    shuffle, which is not true of an aggregate joined on its own grouping key. Packing the join keys into
    a struct forces that shuffle, at the cost of reshuffling one row per key.
    """
    join_key = struct(*keys)
    lookup = aggregates.withColumn("_key", join_key).drop(*keys)
    return df.join(lookup, join_key == col("_key"), how).drop("_key")
