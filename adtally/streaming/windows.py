"""Event-time window aggregations, updated whenever late events arrive."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adtally.functions.metrics import all_not_null, safe_divide
from adtally.functions.times import utc_date, week_start
from adtally.functions.totals import AMOUNT_COLUMNS, TRAFFIC_COLUMNS, traffic_totals
from adtally.operators.merge import merge_totals
from adtally.schemas import (
    EVENT_SCHEMA,
    TIMESTAMP_NTZ,
    TRAFFIC_TOTALS_SCHEMA,
    build_schema,
    select_fields,
)
from adtally.session import cached
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.streaming.runner import run_stream


@dataclass(frozen=True)
class WindowTable:
    """A table of ``measures`` aggregated by ``key`` and window.

    It is partitioned by ``period``, so each batch rewrites only the affected partitions.
    """

    name: str
    key: str
    length: str
    slide: str
    measures: tuple[str, ...]
    period: Callable[[str], Column]

    @property
    def schema(self) -> StructType:
        return build_schema(
            build_schema(
                select_fields(EVENT_SCHEMA, self.key), window_start=TIMESTAMP_NTZ
            ),
            select_fields(TRAFFIC_TOTALS_SCHEMA, *self.measures),
        )

    def maintain(
        self, warehouse: Warehouse, events: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        valid_events = events.filter(all_not_null("ts")).select(
            self.key, "ts", *AMOUNT_COLUMNS
        )
        return run_stream(warehouse, self.name, valid_events, self._stage, every)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.snapshot().read(self.name, self.schema)

    def _stage(self, transaction: Transaction, events: DataFrame) -> None:
        """Merge a batch into the totals, pre-aggregating per slide so overlapping windows do not fan out raw events."""
        partition_col = self.period("window_start")
        slide_start = window("ts", self.slide)["start"].alias("ts")
        with cached(
            events.groupBy(self.key, slide_start).agg(*traffic_totals(*self.measures))
        ) as slide_totals:
            windowed_df = slide_totals.withColumn(
                "window_start", window("ts", self.length, self.slide)["start"]
            )
            affected_dates = [
                partition_date
                for (partition_date,) in windowed_df.select(partition_col)
                .distinct()
                .collect()
            ]
            stored_df = transaction.base.read(
                self.name, self.schema, dates=affected_dates
            )
            totals_df = merge_totals(
                stored_df,
                windowed_df.select(*self.schema.names),
                [self.key, "window_start"],
            )
            transaction.replace_dates(
                self.name, totals_df, partition_col, affected_dates
            )


PUBLISHER_HOURLY_WINDOWS = WindowTable(
    "publisher_hours", "publisher_id", "1 hour", "1 hour", TRAFFIC_COLUMNS, week_start
)
CAMPAIGN_SLIDING_WINDOWS = WindowTable(
    "campaign_sliding_days",
    "campaign_id",
    "24 hours",
    "6 hours",
    ("event_count", "clicks", "applies", "cost"),
    utc_date,
)


def maintain_publisher_hours(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each publisher's traffic and spend in hourly tumbling event-time windows."""
    return PUBLISHER_HOURLY_WINDOWS.maintain(warehouse, events, every)


def publisher_hours(warehouse: Warehouse) -> DataFrame:
    """Read the hourly publisher totals and add the click-through rate."""
    return PUBLISHER_HOURLY_WINDOWS.read(warehouse).withColumn(
        "ctr", safe_divide("clicks", "impressions")
    )


def maintain_campaign_days(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each campaign's spend and applications in 24-hour windows that slide every six hours."""
    return CAMPAIGN_SLIDING_WINDOWS.maintain(
        warehouse, events.filter(all_not_null("campaign_id")), every
    )


def campaign_days(warehouse: Warehouse) -> DataFrame:
    """Read the campaign windows with cost per application. ``fruitless`` flags spend with no applications."""
    has_spend_without_applies = (col("cost") > 0) & (col("applies") <= 0)
    return CAMPAIGN_SLIDING_WINDOWS.read(warehouse).withColumns(
        {"cpa": safe_divide("cost", "applies"), "fruitless": has_spend_without_applies}
    )
