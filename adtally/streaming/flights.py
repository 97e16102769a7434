"""Sessionize each job's events into ad flights, which end after more than two days of inactivity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.metrics import all_not_null
from adtally.functions.times import utc_date, week_start
from adtally.functions.totals import sum_columns, traffic_totals
from adtally.schemas import BIGINT, DOUBLE, TIMESTAMP_NTZ, build_schema
from adtally.session import cached
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.streaming.runner import run_stream

FLIGHTS_TABLE = "job_flights"
FLIGHT_SCHEMA = build_schema(
    job_id=BIGINT,
    flight_start=TIMESTAMP_NTZ,
    flight_end=TIMESTAMP_NTZ,
    event_count=BIGINT,
    clicks=BIGINT,
    applies=BIGINT,
    cost=DOUBLE,
)
MAX_FLIGHT_GAP = timedelta(hours=48)

_MEASURES = ("event_count", "clicks", "applies", "cost")


def maintain_flights(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each job's flights. A late event may extend a stored flight or merge two."""
    valid_events = events.filter(all_not_null("job_id", "ts")).select(
        "job_id", "ts", "clicks", "apply_count", "cost"
    )
    return run_stream(warehouse, FLIGHTS_TABLE, valid_events, _stage, every)


def read_flights(warehouse: Warehouse) -> DataFrame:
    """Read the stored flights, including those still in progress."""
    return warehouse.snapshot().read(FLIGHTS_TABLE, FLIGHT_SCHEMA)


def _stage(transaction: Transaction, events: DataFrame) -> None:
    """Merge a batch into the flights, partitioned by end week. Partitions too old to be affected are pruned."""
    end_week = week_start("flight_end")
    with cached(_build_daily_intervals(events)) as intervals_df:
        lookback_week = week_start(F.min("flight_start") - lit(MAX_FLIGHT_GAP))
        earliest_week, batch_weeks = intervals_df.agg(
            lookback_week, collect_set(end_week)
        ).first()
        if not batch_weeks:
            return
        affected_weeks = {
            *batch_weeks,
            *(
                week
                for week in transaction.base.dates(FLIGHTS_TABLE)
                if week >= earliest_week
            ),
        }
        stored_df = transaction.base.read(
            FLIGHTS_TABLE, FLIGHT_SCHEMA, dates=affected_weeks
        )
        transaction.replace_dates(
            FLIGHTS_TABLE,
            _merge_intervals(stored_df.unionByName(intervals_df)),
            end_week,
            affected_weeks,
        )


def _build_daily_intervals(events: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per job and date to limit skew. A job's same-day events always share a flight."""
    bounds = [F.min("ts").alias("flight_start"), F.max("ts").alias("flight_end")]
    return (
        events.groupBy("job_id", utc_date("ts"))
        .agg(*bounds, *traffic_totals(*_MEASURES))
        .select(*FLIGHT_SCHEMA.names)
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each job's intervals that overlap or are at most ``MAX_FLIGHT_GAP`` apart."""
    job_window = Window.partitionBy("job_id").orderBy("flight_start", "flight_end")
    max_previous_end = F.max("flight_end").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_flight = col("flight_start") - max_previous_end > lit(MAX_FLIGHT_GAP)
    return (
        intervals_df.withColumn("takes_off", is_new_flight)
        .withColumn("flight", count_if("takes_off").over(job_window))
        .groupBy("job_id", "flight")
        .agg(
            F.min("flight_start").alias("flight_start"),
            F.max("flight_end").alias("flight_end"),
            *sum_columns(*_MEASURES),
        )
        .drop("flight")
    )
