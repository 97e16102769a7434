"""Running totals over streams that contain duplicate or updated rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, first, lit, struct
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.metrics import all_not_null, click_spend
from adtally.functions.times import in_time_range
from adtally.functions.totals import AMOUNT_COLUMNS, TRAFFIC_COLUMNS, traffic_totals
from adtally.operators.batches import get_time_range
from adtally.operators.enrich import with_job_attributes, with_publisher_attributes
from adtally.operators.merge import merge_totals
from adtally.operators.versions import (
    LEDGER_SCHEMA,
    COST_UNIT_COLUMN,
    WRITE_ORDER,
    ledger_delta_columns,
    get_latest_by_key,
    finalize_ledger,
)
from adtally.schemas import (
    BIGINT,
    BOOLEAN,
    EVENT_SCHEMA,
    TRACKING_WRITE_SCHEMA,
    TRAFFIC_TOTALS_SCHEMA,
    build_schema,
    select_fields,
)
from adtally.session import cached, run_concurrently
from adtally.sources.keyed import KeyedTable
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.streaming.runner import run_stream

REPORT_TOTALS_TABLE = "report_totals"
COUNTED_REPORTS_TABLE = "counted_reports"
_REPORT_KEYS = ("industry", "publisher_quality")
_REPORT_TOTALS_SCHEMA = build_schema(
    select_fields(EVENT_SCHEMA, *_REPORT_KEYS), TRAFFIC_TOTALS_SCHEMA
)

CORRECTED_TOTALS_TABLE = "corrected_publisher_totals"
_CORRECTED_TOTALS_SCHEMA = build_schema(
    build_schema(publisher_id=BIGINT, rewritten_events=BIGINT), LEDGER_SCHEMA
)
_WRITE_SCHEMA = select_fields(
    TRACKING_WRITE_SCHEMA, "event_id", *WRITE_ORDER, "publisher_id", *AMOUNT_COLUMNS
)
LATEST_WRITES = KeyedTable(
    "standing_writes", "event_id", build_schema(_WRITE_SCHEMA, rewritten=BOOLEAN)
)


def maintain_report_totals(
    warehouse: Warehouse,
    reports: DataFrame,
    publishers: DataFrame,
    jobs: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals by industry and publisher tier from unenriched reports, deduplicated by event ID."""
    projected_df = reports.select(
        "event_id",
        "ts",
        "publisher_id",
        "job_id",
        "bid",
        "impressions",
        "clicks",
        "apply_count",
    )
    return run_stream(
        warehouse,
        REPORT_TOTALS_TABLE,
        projected_df,
        partial(_stage_reports, publishers, jobs),
        every,
    )


def report_totals(warehouse: Warehouse) -> DataFrame:
    """Read the stored totals by industry and publisher tier."""
    return warehouse.snapshot().read(REPORT_TOTALS_TABLE, _REPORT_TOTALS_SCHEMA)


def _stage_reports(
    publishers: DataFrame, jobs: DataFrame, transaction: Transaction, reports: DataFrame
) -> None:
    # Duplicates are exact copies, so only IDs within the batch's event-time range need to be read.
    # The IDs are stored sorted by time, which lets the scan skip the rest.
    keys_df = reports.select("event_id", "ts")
    in_batch_range = col("ts").isNull() | in_time_range(
        "ts", *get_time_range(keys_df, "ts")
    )
    seen_keys_df = transaction.base.read(COUNTED_REPORTS_TABLE, keys_df.schema).filter(
        in_batch_range
    )

    with cached(
        reports.dropDuplicates(["event_id"]).join(seen_keys_df, "event_id", "anti")
    ) as new_reports:
        placement_totals = (
            new_reports.withColumn("cost", click_spend())
            .groupBy("job_id", "publisher_id")
            .agg(*traffic_totals())
        )
        enriched_df = with_job_attributes(
            with_publisher_attributes(placement_totals, publishers), jobs
        )
        stored_df = transaction.base.read(REPORT_TOTALS_TABLE, _REPORT_TOTALS_SCHEMA)
        totals_df = merge_totals(
            stored_df, enriched_df.select(*_REPORT_TOTALS_SCHEMA.names), _REPORT_KEYS
        )
        tasks = [
            lambda: transaction.replace(REPORT_TOTALS_TABLE, totals_df),
            lambda: transaction.append(
                COUNTED_REPORTS_TABLE,
                new_reports.select(*keys_df.columns).sortWithinPartitions("ts"),
            ),
        ]
        run_concurrently(reports.sparkSession, tasks)


def maintain_corrected_totals(
    warehouse: Warehouse, writes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain publisher totals from a stream of writes, where an update replaces its event's earlier contribution."""
    return run_stream(
        warehouse,
        CORRECTED_TOTALS_TABLE,
        writes.select(*_WRITE_SCHEMA.names),
        _stage_writes,
        every,
    )


def corrected_totals(warehouse: Warehouse) -> DataFrame:
    """Read the stored publisher totals. ``rewritten_events`` counts the events with more than one write."""
    totals_df = finalize_ledger(
        warehouse.snapshot().read(CORRECTED_TOTALS_TABLE, _CORRECTED_TOTALS_SCHEMA),
        ["publisher_id"],
    )
    return totals_df.select(
        "publisher_id", "event_count", "rewritten_events", *TRAFFIC_COLUMNS[1:]
    )


def _stage_writes(transaction: Transaction, writes: DataFrame) -> None:
    """For each event in the batch, retract its stored write from the totals, then add and upsert the latest write."""
    stored_writes = LATEST_WRITES.lookup(transaction.base, writes).withColumn(
        "counted", struct("*")
    )
    deduped_df = get_latest_by_key(
        writes.withColumn("rewritten", lit(False)).unionByName(
            stored_writes, allowMissingColumns=True
        ),
        "event_id",
        WRITE_ORDER,
        rewritten=bool_or("rewritten") | (F.min("write_id") < F.max("write_id")),
        counted=first("counted", ignorenulls=True),
    )
    with cached(deduped_df) as latest_writes:
        retracted_writes = latest_writes.filter(all_not_null("counted")).select(
            "counted.*"
        )
        deltas_df = _build_ledger_deltas(latest_writes, 1).union(
            _build_ledger_deltas(retracted_writes, -1)
        )
        stored_df = transaction.base.read(
            CORRECTED_TOTALS_TABLE, _CORRECTED_TOTALS_SCHEMA
        )
        totals_df = merge_totals(
            stored_df, deltas_df, ["publisher_id", COST_UNIT_COLUMN]
        )
        tasks = [
            lambda: transaction.replace(
                CORRECTED_TOTALS_TABLE, totals_df.filter(col("event_count") > 0)
            ),
            lambda: LATEST_WRITES.upsert(transaction, latest_writes),
        ]
        run_concurrently(writes.sparkSession, tasks)


def _build_ledger_deltas(writes: DataFrame, sign: int) -> DataFrame:
    rewritten_delta = (col("rewritten").cast(BIGINT) * sign).alias("rewritten_events")
    return writes.select("publisher_id", rewritten_delta, *ledger_delta_columns(sign))
