"""Write a stream to a warehouse with exactly-once semantics."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.plans.upkeep import gather_small_batches
from adtally.sources.warehouse import Transaction, Warehouse

COMPACTION_INTERVAL = 100


class AlreadyLoadedError(ValueError):
    """Raised when a new stream targets outputs that another job has already populated."""


def run_stream(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    stage_fn: Callable[[Transaction, DataFrame], Any],
    every: str | None = None,
    add_to_existing: bool = False,
) -> StreamingQuery:
    """Run ``stage_fn`` on each micro-batch of ``stream_df`` and commit its writes, tracking progress under ``table``.

    Without ``every``, process all available data and return when done. With a trigger interval such as
    ``"1 minute"``, keep running in the background.

    The batch ID is committed atomically with the batch's outputs. If the job stops before Spark checkpoints
    that batch, Spark replays it and the replay is skipped. Spark cannot push down filters or projections
    from ``stage_fn`` into the scan, so apply them to ``stream_df``.

    A new stream reads its source from the beginning, so a non-empty ``table`` is rejected unless
    ``add_to_existing`` confirms that its rows came from another source.
    """
    checkpoint = _get_checkpoint_path(warehouse, table, add_to_existing)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        transaction = warehouse.begin()
        stream_progress = transaction.progress.get(table, {})
        if stream_progress.get("checkpoint") != checkpoint:
            raise RuntimeError(
                f"{table} was reset while its stream ran; start the stream again"
            )
        if batch_id <= stream_progress["last_batch"]:
            return
        # Let AQE coalesce the partitions of small cached batches. This only affects the stream's own session.
        batch.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        stage_fn(transaction, batch)
        transaction.progress[table] = {**stream_progress, "last_batch": batch_id}
        transaction.commit()
        if (batch_id + 1) % COMPACTION_INTERVAL == 0:
            gather_small_batches(warehouse)

    return start_foreach_batch(
        stream_df, commit_batch, warehouse.path(checkpoint), every
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], Any],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` at least once with each micro-batch and its ID. See ``run_stream`` for ``every``."""
    writer = stream_df.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", checkpoint
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _get_checkpoint_path(
    warehouse: Warehouse, table: str, add_to_existing: bool
) -> str:
    """Return the stream's relative checkpoint path, registering a new one if needed.

    The path is stored in the table's progress, so clearing the table restarts the stream from the beginning.
    """
    transaction = warehouse.begin()
    stream_progress = transaction.progress.get(table)
    if stream_progress is None:
        if transaction.base.folders(table) and not add_to_existing:
            raise AlreadyLoadedError(
                f"{table} already holds rows, which a new stream might count again"
            )
        stream_progress = {
            "checkpoint": f"streams/{table}-{uuid.uuid4().hex[:12]}",
            "last_batch": -1,
        }
        transaction.progress[table] = stream_progress
        transaction.commit()
    elif stream_progress["last_batch"] >= 0 and not warehouse.files.exists(
        warehouse.path(stream_progress["checkpoint"])
    ):
        raise RuntimeError(
            f"The checkpoint of {table} is missing, so its stream cannot tell what it has read"
        )
    return stream_progress["checkpoint"]
