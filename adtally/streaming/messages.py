"""Ingest a stream of unvalidated JSON messages into an events table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.payloads import STATUS_ACCEPTED, parse_messages
from adtally.operators.versions import get_latest_by_key
from adtally.plans.ingest import REJECTED_MESSAGES_TABLE, REJECTION_COLUMNS
from adtally.schemas import BIGINT, EVENT_SCHEMA, TIMESTAMP_NTZ, build_schema
from adtally.session import cached, run_concurrently
from adtally.sources.keyed import KeyedTable
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.streaming.runner import run_stream

RECEIVED_EVENTS = KeyedTable(
    "received_events",
    "event_id",
    build_schema(
        EVENT_SCHEMA, message_id=BIGINT, received_at=TIMESTAMP_NTZ, message_count=BIGINT
    ),
)


def ingest_messages(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Quarantine invalid messages and upsert the most recently received valid message for each event."""
    return run_stream(warehouse, RECEIVED_EVENTS.name, messages, _stage, every)


def _stage(transaction: Transaction, messages: DataFrame) -> None:
    is_accepted = col("status") == STATUS_ACCEPTED
    with cached(parse_messages(messages)) as parsed_df:
        accepted_df = parsed_df.filter(is_accepted).withColumn(
            "message_count", lit(1).cast(BIGINT)
        )
        accepted_df = accepted_df.select(*RECEIVED_EVENTS.schema.names)
        latest_df = get_latest_by_key(
            accepted_df.union(RECEIVED_EVENTS.lookup(transaction.base, accepted_df)),
            "event_id",
            ["received_at", "message_id"],
            message_count=F.sum("message_count"),
        )
        rejected_df = parsed_df.filter(~is_accepted).select(*REJECTION_COLUMNS)
        tasks = [
            lambda: RECEIVED_EVENTS.upsert(transaction, latest_df),
            lambda: transaction.append(REJECTED_MESSAGES_TABLE, rejected_df),
        ]
        run_concurrently(messages.sparkSession, tasks)
