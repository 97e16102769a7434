"""Incrementally correct stored totals when events are updated, using only the changed events.

Both correction jobs take ``counted``, the event versions already included in the stored totals, and a log of
newer ``writes``. Each event's old version is retracted and its latest write is added. If logs
overlap or arrive out of order, pass each through ``ingest.get_effective_writes`` first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from adtally.functions.metrics import all_not_null
from adtally.functions.times import utc_date
from adtally.functions.totals import AMOUNT_COLUMNS, TRAFFIC_COLUMNS, sum_columns
from adtally.operators.merge import merge_totals
from adtally.operators.versions import (
    LEDGER_TOTALS_SCHEMA,
    COST_UNIT_COLUMN,
    ledger_delta_columns,
    finalize_ledger,
    standing_writes,
)
from adtally.plans.upserts import commit_batch_once, import_table
from adtally.session import materialize
from adtally.sources.warehouse import Transaction, Warehouse

CAMPAIGN_TOTALS_TABLE = "campaign_totals"
DAILY_TOTALS_TABLE = "daily_publisher_totals"

_DAILY_KEYS = ("event_date", "publisher_id")


def store_campaign_totals(warehouse: Warehouse, events: DataFrame) -> bool:
    """Initialize the campaign totals ledger from existing events."""
    return import_table(
        warehouse,
        CAMPAIGN_TOTALS_TABLE,
        _aggregate_deltas_by_campaign(events.withColumn("sign", lit(1))),
    )


def correct_campaign_totals(
    warehouse: Warehouse, batch_id: str, counted: DataFrame, writes: DataFrame
) -> bool:
    """Apply event updates to the campaign totals. A campaign with no remaining events is no longer reported."""

    def stage_corrections(transaction: Transaction) -> None:
        deltas_df = _aggregate_deltas_by_campaign(
            _build_signed_versions(counted, writes, ["campaign_id"])
        )
        corrected_df = merge_totals(
            transaction.base.read(CAMPAIGN_TOTALS_TABLE),
            deltas_df,
            ["campaign_id", COST_UNIT_COLUMN],
        )
        transaction.replace(
            CAMPAIGN_TOTALS_TABLE,
            corrected_df.filter("event_count > 0 OR retracted > 0"),
        )

    return commit_batch_once(
        warehouse, CAMPAIGN_TOTALS_TABLE, batch_id, stage_corrections
    )


def campaign_totals(warehouse: Warehouse) -> DataFrame:
    """Read the stored campaign totals. ``retracted`` is the number of retracted event versions."""
    return finalize_ledger(warehouse.read(CAMPAIGN_TOTALS_TABLE), ["campaign_id"])


def store_daily_totals(warehouse: Warehouse, events: DataFrame) -> bool:
    """Initialize the daily publisher totals from existing events, partitioned by date."""
    totals_df = _aggregate_deltas_by_day(events.withColumn("sign", lit(1))).withColumn(
        "restated", lit(False)
    )
    return import_table(
        warehouse, DAILY_TOTALS_TABLE, totals_df, by_date=col("event_date")
    )


def restate_days(
    warehouse: Warehouse, batch_id: str, counted: DataFrame, writes: DataFrame
) -> bool:
    """Apply late and updated events to the daily totals, reading and rewriting only the affected date partitions."""

    def stage_corrections(transaction: Transaction) -> None:
        deltas_df = materialize(
            _aggregate_deltas_by_day(
                _build_signed_versions(counted, writes, ["ts", "publisher_id"])
            )
        )
        affected_dates = [
            row.event_date
            for row in deltas_df.select("event_date").distinct().collect()
        ]
        corrected_df = merge_totals(
            transaction.base.read(DAILY_TOTALS_TABLE, dates=affected_dates),
            deltas_df,
            [*_DAILY_KEYS, COST_UNIT_COLUMN],
        )
        restated_df = corrected_df.filter(col("event_count") > 0).withColumn(
            "restated", lit(True)
        )
        transaction.replace_dates(
            DAILY_TOTALS_TABLE, restated_df, col("event_date"), affected_dates
        )

    return commit_batch_once(warehouse, DAILY_TOTALS_TABLE, batch_id, stage_corrections)


def daily_totals(warehouse: Warehouse) -> DataFrame:
    """Read the stored daily totals. ``restated`` flags the dates that have changed since they were first stored."""
    return finalize_ledger(
        warehouse.read(DAILY_TOTALS_TABLE), [*_DAILY_KEYS, "restated"]
    ).select(*_DAILY_KEYS, *TRAFFIC_COLUMNS, "restated")


def _build_signed_versions(
    counted: DataFrame, writes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    columns = [*keys, *AMOUNT_COLUMNS]
    retracted_df = counted.join(
        writes.select("event_id").distinct(), "event_id", "semi"
    )
    added_df = standing_writes(writes, *columns).select(*columns, lit(1).alias("sign"))
    return added_df.union(retracted_df.select(*columns, lit(-1)))


def _aggregate_deltas_by_campaign(signed_df: DataFrame) -> DataFrame:
    sign = col("sign")
    return (
        signed_df.filter(all_not_null("campaign_id"))
        .select("campaign_id", "sign", *ledger_delta_columns(sign))
        .groupBy("campaign_id", COST_UNIT_COLUMN)
        .agg(
            *sum_columns(*LEDGER_TOTALS_SCHEMA.names),
            count_if(sign < 0).alias("retracted")
        )
    )


def _aggregate_deltas_by_day(signed_df: DataFrame) -> DataFrame:
    return (
        signed_df.filter(all_not_null("ts"))
        .select(
            utc_date("ts").alias("event_date"),
            "publisher_id",
            *ledger_delta_columns(col("sign"))
        )
        .groupBy(*_DAILY_KEYS, COST_UNIT_COLUMN)
        .agg(*sum_columns(*LEDGER_TOTALS_SCHEMA.names))
    )
