"""Streaming version of the refresh job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.conform import conform_to_schema
from adtally.plans.refresh import RAW_EVENTS_TABLE, stage_batch
from adtally.plans.relational import deliver_batch
from adtally.schemas import EVENT_SCHEMA
from adtally.sources.database import Database
from adtally.sources.files import HadoopFileSystem
from adtally.sources.warehouse import Warehouse
from adtally.streaming.runner import AlreadyLoadedError, run_stream, start_foreach_batch


def stream_refresh(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = None,
    add_to_existing: bool = False,
) -> StreamingQuery:
    """Incrementally update the raw table and the five summaries as events arrive.

    Progress is tracked by source files or offsets rather than event time, so late rows are included. A new
    stream on a populated warehouse is rejected unless ``add_to_existing`` confirms that its events are new.
    """
    return run_stream(
        warehouse,
        RAW_EVENTS_TABLE,
        conform_to_schema(events, EVENT_SCHEMA),
        stage_batch,
        every,
        add_to_existing,
    )


def stream_to_database(
    database: Database,
    events: DataFrame,
    checkpoint: str,
    every: str | None = None,
    add_to_existing: bool = False,
    raw_name: str = RAW_EVENTS_TABLE,
) -> StreamingQuery:
    """Incrementally update a reporting database as events arrive, including late events.

    The database logs each batch under the query ID, which makes replays idempotent. That ID is stored in the
    shared ``checkpoint`` directory, so a new directory starts a new stream that reloads the entire source.
    A new stream on a populated database is rejected unless ``add_to_existing`` confirms that its events are new.
    """
    is_new_stream = not HadoopFileSystem(database.spark, checkpoint).names_in(
        checkpoint
    )
    if is_new_stream and not add_to_existing and database.holds_rows(raw_name):
        raise AlreadyLoadedError(
            f"{raw_name} already holds rows, which a new stream might count again"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        deliver_batch(database, f"stream {query_id} batch {batch_id}", batch, raw_name)

    return start_foreach_batch(
        conform_to_schema(events, EVENT_SCHEMA), write_batch, checkpoint, every
    )
