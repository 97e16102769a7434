"""Billing correction feed that compares each update to an event with the original event."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import in_time_range
from adtally.functions.totals import coalesce_zero
from adtally.operators.batches import get_time_range
from adtally.schemas import (
    BIGINT,
    DOUBLE,
    TEXT,
    TRACKING_WRITE_SCHEMA,
    build_schema,
    select_fields,
)
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.streaming.runner import run_stream

CORRECTIONS_TABLE = "correction_feed"
CORRECTION_SCHEMA = build_schema(
    write_id=BIGINT,
    event_id=TEXT,
    old_campaign_id=BIGINT,
    new_campaign_id=BIGINT,
    old_cost=DOUBLE,
    new_cost=DOUBLE,
    click_change=BIGINT,
    apply_change=BIGINT,
)
CORRECTION_PERIOD = timedelta(days=7)

_ORIGINALS = "billed_events"
_WRITES = "billed_writes"
_VERSION_SCHEMA = select_fields(
    TRACKING_WRITE_SCHEMA,
    "write_id",
    "event_id",
    "written_at",
    "campaign_id",
    "clicks",
    "apply_count",
    "cost",
)


def publish_corrections(
    warehouse: Warehouse,
    originals: DataFrame,
    writes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append exactly one correction for each write stored within ``CORRECTION_PERIOD`` after its original event.

    Either stream may lag indefinitely, so both are persisted. Each batch is joined only to the stored
    rows within the relevant ``written_at`` range, so the scan can skip data using file statistics.
    """
    padded_originals = originals.withColumn("write_id", lit(None).cast(BIGINT))
    combined_df = padded_originals.select(*_VERSION_SCHEMA.names).union(
        writes.select(*_VERSION_SCHEMA.names)
    )
    return run_stream(warehouse, CORRECTIONS_TABLE, combined_df, _stage, every)


def read_corrections(warehouse: Warehouse) -> DataFrame:
    """Read all corrections published so far."""
    return warehouse.snapshot().read(CORRECTIONS_TABLE, CORRECTION_SCHEMA)


def _stage(transaction: Transaction, batch: DataFrame) -> None:
    """Join new writes to all originals and stored writes to new originals, so each pair is emitted once."""
    destination = when(col("write_id").isNull(), _ORIGINALS).otherwise(_WRITES)
    stored_originals, stored_writes = (
        transaction.base.read(table, _VERSION_SCHEMA) for table in (_ORIGINALS, _WRITES)
    )
    new_originals, new_writes = transaction.route(
        batch, destination, dict.fromkeys((_ORIGINALS, _WRITES), _VERSION_SCHEMA.names)
    )
    originals_range, writes_range = (
        get_time_range(df, "written_at") for df in (new_originals, new_writes)
    )

    deduped_writes = new_writes.distinct().join(
        stored_writes.filter(in_time_range("written_at", *writes_range)),
        "write_id",
        "anti",
    )
    candidate_originals = new_originals.union(stored_originals).filter(
        in_time_range("written_at", *writes_range, before=CORRECTION_PERIOD)
    )
    candidate_writes = stored_writes.filter(
        in_time_range("written_at", *originals_range, after=CORRECTION_PERIOD)
    ).distinct()
    transaction.append(
        CORRECTIONS_TABLE,
        _build_corrections(deduped_writes, candidate_originals).union(
            _build_corrections(candidate_writes, new_originals)
        ),
    )


def _build_corrections(writes: DataFrame, originals: DataFrame) -> DataFrame:
    delay = col("new.written_at") - col("old.written_at")

    def compute_delta(column: str) -> Column:
        return coalesce_zero(f"new.{column}").cast(BIGINT) - coalesce_zero(
            f"old.{column}"
        )

    return (
        writes.alias("new")
        .join(originals.alias("old"), "event_id")
        .filter(delay.between(lit(timedelta(0)), lit(CORRECTION_PERIOD)))
        .select(
            "new.write_id",
            "event_id",
            col("old.campaign_id").alias("old_campaign_id"),
            col("new.campaign_id").alias("new_campaign_id"),
            col("old.cost").alias("old_cost"),
            col("new.cost").alias("new_cost"),
            compute_delta("clicks").alias("click_change"),
            compute_delta("apply_count").alias("apply_change"),
        )
    )
