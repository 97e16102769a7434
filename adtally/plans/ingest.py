"""Ingestion jobs for the source table: prepare reports, validate messages and events, and apply writes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, struct, when

from adtally.operators.enrich import reports_to_events
from adtally.operators.payloads import STATUS_ACCEPTED, parse_messages
from adtally.operators.screening import load_problems
from adtally.operators.versions import WRITE_ORDER, get_latest_by_key
from adtally.schemas import (
    BIGINT,
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    EVENT_MESSAGE_SCHEMA,
    TRACKING_WRITE_SCHEMA,
)
from adtally.sources.keyed import KeyedTable
from adtally.sources.warehouse import Snapshot, Warehouse

PREPARED_EVENTS = KeyedTable("prepared_events", "event_id", EVENT_SCHEMA)
SOURCE_EVENTS = KeyedTable("source_events", "event_id", TRACKING_WRITE_SCHEMA)

ACCEPTED_MESSAGES_TABLE = "accepted_messages"
REJECTED_MESSAGES_TABLE = "rejected_messages"
ACCEPTED_EVENTS_TABLE = "accepted_events"
QUARANTINED_EVENTS_TABLE = "quarantined_events"

REJECTION_COLUMNS = (*EVENT_MESSAGE_SCHEMA.names, "status")


def prepare_events(
    warehouse: Warehouse, reports: DataFrame, publishers: DataFrame, jobs: DataFrame
) -> Snapshot:
    """Enrich raw reports with the current publisher and job attributes, and upsert them by ``event_id``."""
    transaction = warehouse.begin()
    PREPARED_EVENTS.upsert(transaction, reports_to_events(reports, publishers, jobs))
    return transaction.commit()


def import_source(warehouse: Warehouse, events: DataFrame) -> Snapshot:
    """Initialize the source table from an export with one row per event. Any write supersedes an imported row."""
    transaction = warehouse.begin()
    SOURCE_EVENTS.replace(
        transaction, events.withColumn("write_id", lit(None).cast(BIGINT))
    )
    return transaction.commit()


def apply_writes(warehouse: Warehouse, writes: DataFrame) -> Snapshot:
    """Upsert a log of full-row writes into the source table, without rewriting that table.

    The write with the greatest ``(written_at, write_id)`` wins, including against previously applied writes.
    Logs may therefore overlap, be replayed or arrive out of order.
    """
    transaction = warehouse.begin()
    SOURCE_EVENTS.upsert(transaction, get_effective_writes(transaction.base, writes))
    return transaction.commit()


def get_effective_writes(snapshot: Snapshot, writes: DataFrame) -> DataFrame:
    """Return each event's latest write in the log, unless the source table already has that write or a later one."""
    write_version = struct(*WRITE_ORDER)
    applied_df = SOURCE_EVENTS.versions(snapshot, writes).filter(
        col("write_id").isNotNull()
    )
    applied_df = applied_df.select(
        col("event_id").alias("applied_id"), write_version.alias("applied_at")
    )
    is_stale = (col("event_id") == col("applied_id")) & (
        write_version <= col("applied_at")
    )
    return get_latest_by_key(writes, "event_id", WRITE_ORDER).join(
        applied_df, is_stale, "anti"
    )


def read_current_events(snapshot: Snapshot) -> DataFrame:
    """Read the latest version of each event from the source table, including its ``written_at``."""
    return SOURCE_EVENTS.read(snapshot).drop("write_id")


def check_messages(warehouse: Warehouse, messages: DataFrame) -> Snapshot:
    """Append valid messages to a typed table, and quarantine invalid ones with their payload and rejection reason."""
    transaction = warehouse.begin()
    transaction.route(
        parse_messages(messages).withColumn(
            "payload", when(col("status") != STATUS_ACCEPTED, col("payload"))
        ),
        when(col("status") == STATUS_ACCEPTED, ACCEPTED_MESSAGES_TABLE).otherwise(
            REJECTED_MESSAGES_TABLE
        ),
        {
            ACCEPTED_MESSAGES_TABLE: ["message_id", "received_at", *EVENT_COLUMNS],
            REJECTED_MESSAGES_TABLE: REJECTION_COLUMNS,
        },
    )
    return transaction.commit()


def screen_events(warehouse: Warehouse, events: DataFrame) -> Snapshot:
    """Append valid events unchanged, and quarantine invalid ones, untruncated, with their validation errors."""
    transaction = warehouse.begin()
    transaction.route(
        events.withColumn("problems", load_problems()),
        when(size("problems") == 0, ACCEPTED_EVENTS_TABLE).otherwise(
            QUARANTINED_EVENTS_TABLE
        ),
        {
            ACCEPTED_EVENTS_TABLE: events.columns,
            QUARANTINED_EVENTS_TABLE: [*events.columns, "problems"],
        },
    )
    return transaction.commit()
