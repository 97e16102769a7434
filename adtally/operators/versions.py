"""Resolve the latest version of events that are written more than once, and adjust totals for updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import DecimalType

from adtally.functions.totals import (
    to_fixed_point,
    coalesce_zero,
    sum_fixed_point,
    total,
)
from adtally.schemas import BIGINT, DOUBLE, build_schema

WRITE_ORDER = ("written_at", "write_id")
# A ledger holds totals that stay exact when events are retracted. It has one row per key and cost unit.
COST_UNIT_COLUMN = "cost_unit"
LEDGER_TOTALS_SCHEMA = build_schema(
    event_count=BIGINT,
    impressions=BIGINT,
    clicks=BIGINT,
    applies=BIGINT,
    cost_units=DecimalType(38),
)
LEDGER_SCHEMA = build_schema(build_schema(cost_unit=DOUBLE), LEDGER_TOTALS_SCHEMA)


def get_latest_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus ``extra_aggs`` computed over all rows of the key.

    Uses an aggregate rather than a window, so each task reduces a frequently updated key to one row
    before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in extra_aggs
    ]
    latest_df = df.groupBy(key).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    output_columns = dict.fromkeys([*df.columns, *extra_aggs])
    return latest_df.select(
        *[
            f"_latest.{name}" if name in value_columns else name
            for name in output_columns
        ]
    )


def standing_writes(writes: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` from each event's latest write. Redelivered writes have no effect."""
    projected_df = writes.select("event_id", *WRITE_ORDER, *columns)
    return get_latest_by_key(projected_df, "event_id", WRITE_ORDER).drop(*WRITE_ORDER)


def ledger_delta_columns(sign: Column | int = 1) -> list[Column]:
    """Return one event's contribution to the ``LEDGER_SCHEMA`` columns. A ``sign`` of -1 retracts the event."""
    cost_unit, cost_units = to_fixed_point("cost")
    amounts = (
        lit(1),
        coalesce_zero("impressions"),
        coalesce_zero("clicks"),
        coalesce_zero("apply_count"),
        cost_units,
    )
    signed_amounts = [
        (amount.cast(BIGINT) * sign).cast(field.dataType).alias(field.name)
        for field, amount in zip(LEDGER_TOTALS_SCHEMA, amounts, strict=True)
    ]
    return [cost_unit.alias(COST_UNIT_COLUMN), *signed_amounts]


def finalize_ledger(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up a ledger to one row per key that has events, converting fixed-point cost units back to ``cost``."""
    totals = [
        (
            sum_fixed_point(COST_UNIT_COLUMN, name).alias("cost")
            if name == "cost_units"
            else total(name).alias(name)
        )
        for name in ledger.columns
        if name not in (*keys, COST_UNIT_COLUMN)
    ]
    return ledger.groupBy(*keys).agg(*totals).filter(col("event_count") > 0)
