"""Run each streaming job over all available input in a data directory and return its output."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from adtally.functions.totals import AMOUNT_COLUMNS
from adtally.operators.batches import split_by_bounds
from adtally.operators.summaries import union_summaries
from adtally.period import LAST_TWO_WEEKS_START, LAST_WEEK_START
from adtally.plans.drills import DrillFailure, FailsAfterCommit, FaultyWarehouse
from adtally.plans.refresh import reset
from adtally.plans.status import get_campaign_control_totals
from adtally.session import new_scratch_path
from adtally.sources.readers import Source, read_table, read_tracking, stream_table
from adtally.sources.warehouse import Warehouse
from adtally.streaming import billing, flights, live_totals, messages, windows
from adtally.streaming.refresh import stream_refresh


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three weekly batches in sequence and return the five summaries."""
    warehouse = reset(Warehouse.scratch(spark)).warehouse
    landing_dir = new_scratch_path(spark, "landing")
    for batch in _split_into_weekly_batches(spark, data_dir):
        stream_refresh(warehouse, _land_and_read_stream(batch, landing_dir))
    return union_summaries(warehouse.snapshot().read)


def streaming_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and campaign control totals after recovering from a crash between a commit and its checkpoint."""
    warehouse = reset(Warehouse.scratch(spark)).warehouse
    landing_dir = new_scratch_path(spark, "landing")
    first_batch, second_batch, third_batch = _split_into_weekly_batches(spark, data_dir)
    stream_refresh(warehouse, _land_and_read_stream(first_batch, landing_dir))
    try:
        stream_refresh(
            FaultyWarehouse(warehouse, FailsAfterCommit),
            _land_and_read_stream(second_batch, landing_dir),
        )
    except StreamingQueryException as exc:
        if DrillFailure.__name__ not in str(exc):
            raise
    stream_refresh(warehouse, _land_and_read_stream(third_batch, landing_dir))
    return get_campaign_control_totals(warehouse.snapshot())


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted version of each event in a message stream, with its accepted message count."""
    warehouse = Warehouse.scratch(spark)
    messages.ingest_messages(warehouse, stream_table(spark, data_dir, "event_messages"))
    events = messages.RECEIVED_EVENTS.read(warehouse.snapshot())
    return events.select(
        "event_id", "message_id", "ts", "campaign_id", *AMOUNT_COLUMNS, "message_count"
    )


def stream_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and applications by industry and publisher tier, deduplicating redelivered reports."""
    warehouse = Warehouse.scratch(spark)
    dimensions = [
        read_table(spark, data_dir, name) for name in ("publishers", "job_postings")
    ]
    live_totals.maintain_report_totals(
        warehouse, stream_table(spark, data_dir, "ad_reports"), *dimensions
    )
    return live_totals.report_totals(warehouse)


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's traffic and spend in hourly tumbling event-time windows."""
    warehouse = Warehouse.scratch(spark)
    windows.maintain_publisher_hours(
        warehouse, stream_table(spark, data_dir, "tracking")
    )
    return windows.publisher_hours(warehouse)


def stream_sliding_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's spend and cost per application in 24-hour sliding windows."""
    warehouse = Warehouse.scratch(spark)
    windows.maintain_campaign_days(warehouse, stream_table(spark, data_dir, "tracking"))
    return windows.campaign_days(warehouse)


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publisher totals from a stream of writes, counting only the latest write for each event."""
    warehouse = Warehouse.scratch(spark)
    live_totals.maintain_corrected_totals(
        warehouse, stream_table(spark, data_dir, "tracking_writes")
    )
    return live_totals.corrected_totals(warehouse)


def stream_job_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's flights (periods of continuous advertising)."""
    warehouse = Warehouse.scratch(spark)
    flights.maintain_flights(warehouse, stream_table(spark, data_dir, "tracking"))
    return flights.read_flights(warehouse)


def stream_correction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing corrections comparing each update within the correction period with its original event."""
    warehouse = Warehouse.scratch(spark)
    streams = [
        stream_table(spark, data_dir, name) for name in ("tracking", "tracking_writes")
    ]
    billing.publish_corrections(warehouse, *streams)
    return billing.read_corrections(warehouse)


def _split_into_weekly_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_bounds(
        read_tracking(spark, data_dir),
        "written_at",
        LAST_TWO_WEEKS_START,
        LAST_WEEK_START,
    )


def _land_and_read_stream(df: DataFrame, landing_dir: str) -> DataFrame:
    """Append ``df`` to the landing directory and read that directory as a stream."""
    df.write.mode("append").parquet(landing_dir)
    return Source(landing_dir).stream(df.sparkSession)
