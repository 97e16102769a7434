"""Idempotent batch upserts into individual keyed tables. Redelivering a batch ID has no effect."""

import hashlib
import math
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, lit, when

from adtally.functions.metrics import all_not_null, safe_divide
from adtally.operators.conform import conform_to_schema
from adtally.operators.enrich import enrich
from adtally.operators.merge import (
    GREATEST,
    KEEP,
    LEAST,
    combine_duplicate_keys,
    merge_keyed,
)
from adtally.operators.summaries import SummarySpec, unkeyed_groups
from adtally.operators.versions import WRITE_ORDER, get_latest_by_key
from adtally.plans.refresh import NULL_KEY_GROUPS_TABLE, stage_summary
from adtally.schemas import BIGINT, JOB_ATTRIBUTES, JOB_POSTING_SCHEMA
from adtally.session import materialize, run_concurrently
from adtally.sources.warehouse import Transaction, Warehouse

PLACEMENTS_TABLE = "placement_summary"
JOBS_TABLE = "job_postings"
JOB_LIFETIMES_TABLE = "job_lifetimes"
MIN_RANGE_ROWS = 2000

_LIFETIME_MEANS = {
    "quality": "quality_score",
    "ctr": "ctr",
    "cpc": "cpc",
    "cpa": "cpa",
    "roi": "roi",
}


def commit_batch_once(
    warehouse: Warehouse,
    table: str,
    batch_id: str,
    stage_writes: Callable[[Transaction], Any],
) -> bool:
    """Commit the output of ``stage_writes`` with the batch ID. Return ``False`` if the batch was already applied.

    A commit records only its own batch ID. Before committing, each attempt writes a marker file for its version
    to the batch's directory, so a redelivery checks only those commits, regardless of the number of past batches.
    """
    transaction = warehouse.begin()
    marker_dir = warehouse.path(
        f"batches/{table}-{hashlib.sha256(batch_id.encode()).hexdigest()}"
    )
    first_version = transaction.progress.get(table, {}).get(
        "since", transaction.version
    )

    def build_batch_metadata(version: int) -> dict[str, Any]:
        return {"batch_id": batch_id, "version": version, "since": first_version}

    attempted_versions = [
        int(name) for name in warehouse.files.names_in(marker_dir) if name.isdigit()
    ]
    earlier_versions = (
        version for version in attempted_versions if version < transaction.version
    )
    if any(
        warehouse.snapshot(version).progress.get(table) == build_batch_metadata(version)
        for version in earlier_versions
    ):
        return False
    stage_writes(transaction)
    if transaction.version not in attempted_versions:
        warehouse.files.publish_text(f"{marker_dir}/{transaction.version}", batch_id)
    transaction.progress[table] = build_batch_metadata(transaction.version)
    transaction.commit()
    return True


def stage_upsert(
    transaction: Transaction,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    additive: Collection[str] = (),
    order: Sequence[str] = (),
    **merge_options: Any,
) -> None:
    """Stage an upsert using ``combine_duplicate_keys`` and ``merge_keyed``. A missing table is treated as empty."""
    incoming = combine_duplicate_keys(
        incoming, keys, additive, order, merge_options.get("rules")
    )
    stored_df = transaction.base.read(table, incoming.schema)
    transaction.replace(
        table, merge_keyed(stored_df, incoming, keys, additive, **merge_options)
    )


def stage_range_upsert(
    transaction: Transaction,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    additive: Collection[str] = (),
) -> None:
    """Stage an upsert into a large table range-partitioned by key, rewriting only the files with matching keys.

    ``inserted_in`` and ``changed_in`` record the warehouse versions that inserted and last updated each row.
    """
    base_snapshot = transaction.base
    version = lit(transaction.version).cast(BIGINT)
    versioned_df = combine_duplicate_keys(incoming, keys, additive).withColumns(
        {"inserted_in": version, "changed_in": version}
    )
    observation = Observation()
    delta_df = materialize(
        versioned_df.observe(observation, count("*"), F.min(keys[0]), F.max(keys[0]))
    )
    row_count, min_key, max_key = observation.get.values()

    matched_file_names = set(
        base_snapshot.files_holding(
            table, delta_df.select(*keys), among=col(keys[0]).between(min_key, max_key)
        )
    )
    files_to_rewrite = [
        file
        for file in base_snapshot.folders(table)
        if file.rpartition("/")[2] in matched_file_names
    ]
    merged_df = merge_keyed(
        base_snapshot.scan(files_to_rewrite, delta_df.schema),
        delta_df,
        keys,
        additive,
        rules={"inserted_in": KEEP},
    )
    shuffle_partitions = int(
        delta_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_ranges = max(
        len(files_to_rewrite),
        min(shuffle_partitions, math.ceil(row_count / MIN_RANGE_ROWS)),
        1,
    )
    transaction.replace_ranges(table, merged_df, keys, files_to_rewrite, num_ranges)


def upsert(
    warehouse: Warehouse,
    table: str,
    batch_id: str,
    incoming: DataFrame,
    keys: Sequence[str],
    additive: Collection[str] = (),
    order: Sequence[str] = (),
    **merge_options: Any,
) -> bool:
    """Upsert a batch into a stored table and commit. Rows with duplicate keys are applied sequentially by ``order``.

    A null key fails the job, and nothing is committed.
    """
    return commit_batch_once(
        warehouse,
        table,
        batch_id,
        lambda transaction: stage_upsert(
            transaction, table, incoming, keys, additive, order, **merge_options
        ),
    )


def import_table(
    warehouse: Warehouse, table: str, rows: DataFrame, by_date: Column | None = None
) -> bool:
    """Load the initial rows into an empty table."""

    def stage_writes(transaction: Transaction) -> None:
        if transaction.base.folders(table):
            raise ValueError(f"{table} already has content")
        transaction.replace(table, rows, by_date)

    return commit_batch_once(warehouse, table, "opening rows", stage_writes)


def import_summary(warehouse: Warehouse, summary: SummarySpec, rows: DataFrame) -> bool:
    """Initialize a summary from its opening balances, widening 32-bit counters."""
    return import_table(
        warehouse, summary.table, conform_to_schema(rows, summary.schema)
    )


def merge_summary(
    warehouse: Warehouse, summary: SummarySpec, batch_id: str, events: DataFrame
) -> bool:
    """Merge a batch into one of the five summaries. Null-key totals go to ``NULL_KEY_GROUPS_TABLE``."""

    def stage_writes(transaction: Transaction) -> None:
        null_key_df = unkeyed_groups(events, {summary.table: [summary.key]})
        steps = [
            lambda: stage_summary(transaction, summary, enrich(events)),
            lambda: transaction.append(NULL_KEY_GROUPS_TABLE, null_key_df),
        ]
        run_concurrently(warehouse.spark, steps)

    return commit_batch_once(warehouse, summary.table, batch_id, stage_writes)


def merge_backlog(
    warehouse: Warehouse,
    summary: SummarySpec,
    batch_id: str,
    rows: DataFrame,
    order: Sequence[str],
) -> bool:
    """Merge pre-aggregated rows, possibly several per key, into one of the five summaries.

    Counters are summed, and averages come from the last row by ``order``. Rows with a null key are
    quarantined in ``<summary.table>_unkeyed``.
    """
    rows = rows.select(*summary.schema.names, *order)
    valid_df = rows.filter(all_not_null(summary.key))
    null_key_df = rows.filter(isnull(summary.key))

    def stage_writes(transaction: Transaction) -> None:
        steps = [
            lambda: stage_upsert(
                transaction,
                summary.table,
                valid_df,
                [summary.key],
                summary.additive,
                order,
            ),
            lambda: transaction.append(f"{summary.table}_unkeyed", null_key_df),
        ]
        run_concurrently(warehouse.spark, steps)

    return commit_batch_once(warehouse, summary.table, batch_id, stage_writes)


def merge_placements(warehouse: Warehouse, batch_id: str, events: DataFrame) -> bool:
    """Update the counters and latest-batch averages for each job and publisher pair.

    Only the affected job ID ranges are rewritten. Totals for events where either ID is null go to
    ``NULL_KEY_GROUPS_TABLE``.
    """
    keys = ["job_id", "publisher_id"]
    counters = {
        "impressions": "impressions",
        "clicks": "clicks",
        "applies": "apply_count",
    }
    delta_df = (
        events.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            *[
                F.sum(source_column).alias(name)
                for name, source_column in counters.items()
            ],
            avg("bid").alias("avg_bid"),
            avg("quality_score").alias("avg_quality"),
        )
    )

    def stage_writes(transaction: Transaction) -> None:
        steps = [
            lambda: stage_range_upsert(
                transaction, PLACEMENTS_TABLE, delta_df, keys, counters
            ),
            lambda: transaction.append(
                NULL_KEY_GROUPS_TABLE, unkeyed_groups(events, {PLACEMENTS_TABLE: keys})
            ),
        ]
        run_concurrently(warehouse.spark, steps)

    return commit_batch_once(warehouse, PLACEMENTS_TABLE, batch_id, stage_writes)


def placements(warehouse: Warehouse) -> DataFrame:
    """Return the stored placements, with ``merge_action`` showing how the latest batch affected each row."""
    snapshot = warehouse.snapshot()
    placements_df = snapshot.read(PLACEMENTS_TABLE)
    latest_version = snapshot.progress[PLACEMENTS_TABLE]["version"]
    action = when(col("inserted_in") == latest_version, "inserted").when(
        col("changed_in") == latest_version, "updated"
    )
    return placements_df.withColumn("merge_action", action.otherwise("kept")).drop(
        "inserted_in", "changed_in"
    )


def import_jobs(warehouse: Warehouse, jobs: DataFrame) -> bool:
    """Initialize the job dimension from the current postings."""
    return import_table(
        warehouse, JOBS_TABLE, conform_to_schema(jobs, JOB_POSTING_SCHEMA)
    )


def merge_job_attributes(
    warehouse: Warehouse, batch_id: str, writes: DataFrame
) -> bool:
    """Upsert each job's campaign, industry and location from its latest write in the batch."""
    attributes_df = writes.filter(all_not_null("job_id")).select(
        "job_id", *JOB_ATTRIBUTES, *WRITE_ORDER
    )
    latest_df = get_latest_by_key(attributes_df, "job_id", WRITE_ORDER).drop(
        *WRITE_ORDER
    )
    return upsert(
        warehouse,
        JOBS_TABLE,
        batch_id,
        latest_df,
        ["job_id"],
        action_column="merge_action",
        mark_unchanged=True,
    )


def merge_job_lifetimes(warehouse: Warehouse, batch_id: str, events: DataFrame) -> bool:
    """Update the aggregates behind each job's lifetime averages. Batches may arrive in any order.

    Averages are not additive, so the table stores a sum and a count for each; see ``lifetime_averages``.
    """
    additive_aggs = {"event_count": count("*")}
    for name, source_column in _LIFETIME_MEANS.items():
        additive_aggs |= {
            f"{name}_sum": F.sum(col(source_column).cast("double")),
            f"{name}_count": count(source_column),
        }
    delta_df = (
        enrich(events.filter(all_not_null("job_id")))
        .groupBy("job_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *[aggregate.alias(name) for name, aggregate in additive_aggs.items()],
        )
    )
    rules = {"first_ts": LEAST, "last_ts": GREATEST}
    return upsert(
        warehouse,
        JOB_LIFETIMES_TABLE,
        batch_id,
        delta_df,
        ["job_id"],
        additive_aggs,
        rules=rules,
    )


def lifetime_averages(warehouse: Warehouse) -> DataFrame:
    """Return each job's lifetime averages, computed from the stored sums and counts."""
    avg_columns = [
        safe_divide(f"{name}_sum", f"{name}_count", None).alias(f"avg_{name}")
        for name in _LIFETIME_MEANS
    ]
    return warehouse.read(JOB_LIFETIMES_TABLE).select(
        "job_id", "event_count", "first_ts", "last_ts", *avg_columns
    )
