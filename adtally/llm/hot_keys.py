"""Salted joins between a skewed DataFrame and a lookup table with one row per key.

Adaptive query execution detects skewed partitions by their compressed size. Duplicate rows compress to almost
nothing, so it misses the large duplicate groups that are common in a corpus. This module salts keys by row count
instead.
"""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from adtally.llm.runtime import ID_BYTES, id_key, unique_column_name

MIN_SALT_ROWS = 500
MAX_HOT_KEYS = 10_000

_SALTS_PER_TASK = 4


class HotKeys:
    """The most frequent keys in ``counts``, a two-column DataFrame of key and row count.

    At most ``MAX_HOT_KEYS`` keys are collected to the driver, each as the numeric hash computed by ``label``. They
    only affect partitioning, so join results are correct even if the counts are inaccurate.
    """

    def __init__(self, counts: DataFrame, label: Callable[[Column], Column] = xxhash64):
        num_partitions = int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = min(_SALTS_PER_TASK * num_partitions, MAX_HOT_KEYS)
        candidates = counts.toDF("key", "rows").filter(col("rows") > MIN_SALT_ROWS)
        top_keys = (
            candidates.select(label(col("key")), "rows")
            .orderBy(desc("rows"))
            .limit(num_buckets)
            .collect()
        )
        rows_per_salt = max(
            sum(row_count for _, row_count in top_keys) / num_buckets, MIN_SALT_ROWS
        )
        self._label = label
        self._labels_by_salts = defaultdict(list)
        for key_hash, row_count in top_keys:
            if row_count > rows_per_salt:
                self._labels_by_salts[
                    2 ** math.ceil(math.log2(row_count / rows_per_salt))
                ].append(key_hash)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run a null-safe inner, left, semi or anti join on ``key``, salting the hot keys.

        A row's salt is derived from its input partition id. It does not depend on row order, so a task that is
        retried after an executor is lost sends every row to the same shuffle partition.
        """
        salt, right_salt, right_key = (
            unique_column_name(df, name)
            for name in ("_salt", "_other_salt", "_other_key")
        )
        right_df = lookup_df.withColumnRenamed(key, right_key)
        condition = col(key).eqNullSafe(col(right_key))
        if self._labels_by_salts:
            df = df.withColumn(salt, spark_partition_id() % self._salts(key))
            right_df = right_df.withColumn(
                right_salt, explode(sequence(lit(0), self._salts(right_key) - 1))
            )
            condition &= col(salt) == col(right_salt)
        return df.join(right_df, condition, how).drop(salt, right_salt, right_key)

    def _salts(self, key: str) -> Column:
        key_hash = self._label(col(key))
        salt_count = lit(1)
        for num_salts, hot_hashes in self._labels_by_salts.items():
            salt_count = when(key_hash.isin(hot_hashes), num_salts).otherwise(
                salt_count
            )
        return salt_count


def find_hot_document_keys(documents: DataFrame) -> HotKeys:
    """Find the hot keys for joins on ``document_key``. A key is hot only if its id is, so no text is scanned."""
    counts = documents.groupBy(id_key().alias("key")).count()
    return HotKeys(counts, lambda key: xxhash64(substring(key, 1, ID_BYTES)))
