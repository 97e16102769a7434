"""Skew-tolerant window functions (running totals, lag and lead) for groups that may be too large for one task.

A regular window sorts each group in a single task. This module samples the data to find large groups and
range-partitions each into slices by sort order. The window runs per slice, and a summary table with one row
per slice supplies the contribution of the other slices. Sampling only picks split points; results are exact.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from adtally.functions.metrics import as_column
from adtally.functions.totals import coalesce_zero
from adtally.operators.joins import null_safe_join

SLICES_PER_TASK = 8
MIN_SLICE_ROWS = 1000
MAX_SPLIT_POINTS = 100_000
_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class OrderedMeasure:
    """A window function decomposed into steps so that it can be computed per slice."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> OrderedMeasure:
    """Return a measure for the cumulative sum up to and including the current row. Nulls count as 0."""
    value = coalesce_zero(value)
    return OrderedMeasure(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        slice_summary=lambda _: F.sum(value),
        across_slices=lambda slice_sums, window: F.sum(slice_sums).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local, preceding_sum: coalesce_zero(preceding_sum) + local,
    )


def running_count() -> OrderedMeasure:
    """Return a measure for the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> OrderedMeasure:
    """Return a measure for the sum over the row's entire group. Nulls count as 0."""
    value = coalesce_zero(value)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return OrderedMeasure(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        slice_summary=lambda _: F.sum(value),
        across_slices=lambda slice_sums, window: F.sum(slice_sums).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda local, group_total: coalesce(group_total, local),
    )


def lag_value(value: Column | str) -> OrderedMeasure:
    """Return a measure for the previous row's value, which is null for a group's first row."""
    return _offset_measure(value, lag, max_by)


def lead_value(value: Column | str) -> OrderedMeasure:
    """Return a measure for the next row's value, which is null for a group's last row."""
    return _offset_measure(value, lead, min_by)


def _offset_measure(
    value: Column | str, offset_func: Callable[..., Column], edge: Callable[..., Column]
) -> OrderedMeasure:
    # Wrapping in a struct distinguishes a null value in the adjacent row from no adjacent row in the slice.
    value_struct = struct(as_column(value).alias("value"))
    return OrderedMeasure(
        within_slice=lambda window: offset_func(value_struct).over(window),
        slice_summary=lambda sort_key: edge(value_struct, sort_key),
        across_slices=lambda boundary_values, window: offset_func(boundary_values).over(
            window
        ),
        combine=lambda local, adjacent: coalesce(local, adjacent)["value"],
    )


def with_ordered_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: OrderedMeasure
) -> DataFrame:
    """Add ``measures`` over a window partitioned by ``keys`` and sorted ascending by ``order``, which must have no ties.

    The input is shuffled once but scanned several times, so pass a stored table or a cheap view of one.
    If ``keys`` is empty, the whole table is one group.
    """
    keyed_df = df.withColumn("_group", xxhash64(*keys) if keys else lit(0))
    keyed_df = keyed_df.withColumn("_position", struct("_group", *order))
    large_groups, split_points = _choose_split_points(keyed_df)
    if not split_points:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                name: measure.combine(measure.within_slice(group_window), lit(None))
                for name, measure in measures.items()
            }
        )

    sliced_df = _assign_slice_ids(
        keyed_df.withColumn("_is_cut", col("_group").isin(large_groups)), split_points
    )
    slice_keys = [*keys, "_slice"]
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    summary_measures = {
        f"_carried_{name}": measure for name, measure in measures.items()
    }
    slice_summaries = (
        sliced_df.filter("_is_cut")
        .groupBy(*slice_keys)
        .agg(
            *[
                measure.slice_summary(col("_position")).alias(name)
                for name, measure in summary_measures.items()
            ]
        )
        .withColumns(
            {
                name: measure.across_slices(col(name), cross_slice_window)
                for name, measure in summary_measures.items()
            }
        )
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    partial_results = sliced_df.withColumns(
        {name: measure.within_slice(slice_window) for name, measure in measures.items()}
    )
    # Safe to broadcast: one slice per split point plus one per split group is under 2 * MAX_SPLIT_POINTS rows.
    return (
        null_safe_join(partial_results, broadcast(slice_summaries), slice_keys, "left")
        .withColumns(
            {
                name: measure.combine(col(name), col(f"_carried_{name}"))
                for name, measure in measures.items()
            }
        )
        .select(*df.columns, *measures)
    )


def _choose_split_points(keyed_df: DataFrame) -> tuple[list[int], list[str]]:
    """Return the large groups that would fill at least half a task, and their sorted split points as JSON."""
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_sample_size = min(SLICES_PER_TASK * num_partitions, MAX_SPLIT_POINTS // 2)
    sample = (
        keyed_df.select("_group", "_position")
        .sample(
            min(1 / MIN_SLICE_ROWS, target_sample_size / max(keyed_df.count(), 1)),
            seed=0,
        )
        .orderBy("_position")
        .limit(MAX_SPLIT_POINTS)
        .select("_group", to_json("_position", _MICROSECOND_JSON_OPTIONS))
        .collect()
    )
    sample_counts = Counter(group for group, _ in sample)
    large_groups = {
        group for group, count in sample_counts.items() if count >= SLICES_PER_TASK / 2
    }
    return sorted(large_groups), [
        position for group, position in sample if group in large_groups
    ]


def _assign_slice_ids(keyed_df: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Add ``_slice``: the number of split points at or before the row, or 0 if its group is not split.

    Uses a binary search with one projection per step, so it stays within whole-stage code generation.
    """
    pivots_type = ArrayType(keyed_df.schema["_position"].dataType)
    sliced_df = keyed_df.withColumn("_slice", lit(0))
    for step in reversed(range(len(split_points).bit_length())):
        stride = 2**step
        pivots = from_json(
            lit(f"[{','.join(split_points[stride - 1 :: 2 * stride])}]"),
            pivots_type,
            _MICROSECOND_JSON_OPTIONS,
        )
        is_at_or_after_pivot = col("_is_cut") & (
            get(pivots, col("_slice")) <= col("_position")
        )
        sliced_df = sliced_df.withColumn(
            "_slice", col("_slice") * 2 + when(is_at_or_after_pivot, 1).otherwise(0)
        )
    return sliced_df
