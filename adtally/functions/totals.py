"""Aggregates shared by the reports. They ignore nulls, include negative values and return 0 for empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    isnan,
    lit,
    log2,
    sort_array,
    when,
)

from adtally.functions.metrics import as_column, finite_or_null
from adtally.schemas import TRAFFIC_TOTALS_SCHEMA

AMOUNT_COLUMNS = ("impressions", "clicks", "apply_count", "cost")
TRAFFIC_COLUMNS = tuple(TRAFFIC_TOTALS_SCHEMA.names)

COST_PART_COLUMNS = ("cost_finite", "cost_unbounded_up", "cost_unbounded_down")

# IEEE 754 double-precision limits.
_MANTISSA_BITS, _LEAST_EXPONENT = 53, -1074


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def traffic_totals(*columns: str) -> list[Column]:
    """Return aggregates over events for the given ``TRAFFIC_COLUMNS``, or for all five by default."""
    source_columns = {"applies": "apply_count"}
    return [
        (
            count("*")
            if name == "event_count"
            else total(source_columns.get(name, name))
        ).alias(name)
        for name in columns or TRAFFIC_COLUMNS
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column under its original name, to roll up partial aggregates."""
    return [total(name).alias(name) for name in columns]


def split_cost(cost: Column | str = "cost") -> dict[str, Column]:
    """Split a cost into ``COST_PART_COLUMNS``: its finite value and indicators for positive and negative infinity.

    Every part is finite, so multiplying it by zero gives zero. In a matrix product, a single NaN or infinity
    would otherwise propagate to every total. NaN sets both indicators.
    """
    cost = as_column(cost)
    parts = (
        finite_or_null(cost),
        when(isnan(cost) | (cost == float("inf")), 1.0),
        when(isnan(cost) | (cost == float("-inf")), 1.0),
    )
    return {
        name: coalesce_zero(part)
        for name, part in zip(COST_PART_COLUMNS, parts, strict=True)
    }


def cost_from_parts(suffix: str = "") -> Column:
    """Reconstruct the total cost from the summed ``COST_PART_COLUMNS``."""
    finite_cost, pos_inf_count, neg_inf_count = (
        col(name + suffix) for name in COST_PART_COLUMNS
    )
    return (
        finite_cost
        + when(pos_inf_count > 0, float("inf")).otherwise(0.0)
        + when(neg_inf_count > 0, float("-inf")).otherwise(0.0)
    )


def to_fixed_point(amount: Column | str) -> tuple[Column, Column]:
    """Encode a double losslessly as a scale factor and a 64-bit integer multiple of it. Null is treated as 0.

    Integers with the same scale add and cancel without rounding error. The scale is a power of 256 no greater
    than the amount's least significant bit, so amounts of similar magnitude share it. NaN and each infinity
    are encoded with the value itself as the scale and 1 as the integer.
    """
    amount = coalesce_zero(amount)
    exponent = (
        floor((coalesce_zero(log2(F.abs(finite_or_null(amount)))) - _MANTISSA_BITS) / 8)
        * 8
    )
    scale = F.pow(2.0, greatest(exponent, lit(_LEAST_EXPONENT)))
    is_finite = finite_or_null(amount).isNotNull()
    return when(is_finite, scale).otherwise(amount), coalesce(
        (finite_or_null(amount) / scale).cast("bigint"), lit(1)
    )


def sum_fixed_point(scale_column: str, unscaled_column: str) -> Column:
    """Sum fixed-point amounts in a deterministic order. Expects one row per scale, so under 300 rows per group."""
    amounts = collect_list(
        when(
            col(unscaled_column) != 0,
            col(unscaled_column).cast("double") * col(scale_column),
        )
    )
    return aggregate(sort_array(amounts), lit(0.0), lambda acc, amount: acc + amount)
