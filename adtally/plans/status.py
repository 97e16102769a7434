"""Control totals and reconciliation checks for the stored refresh outputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, struct

from adtally.functions.metrics import all_not_null
from adtally.functions.totals import sum_columns
from adtally.operators.summaries import CAMPAIGN_SUMMARY, SUMMARIES, SummarySpec
from adtally.plans.refresh import RAW_EVENTS_TABLE
from adtally.schemas import BIGINT, TEXT, TIMESTAMP_NTZ
from adtally.sources.warehouse import Snapshot

_CLICK_COLUMNS = {RAW_EVENTS_TABLE: "clicks"} | {
    summary.table: summary.counters["clicks"] for summary in SUMMARIES
}


def collect_output_stats(snapshots_by_stage: Mapping[str | int, Snapshot]) -> DataFrame:
    """Return the row count, total clicks and cursor for each of the six output tables in each snapshot."""
    label_structs, table_dfs = [], []
    for stage, snapshot in snapshots_by_stage.items():
        cursor = (
            lit(snapshot.progress.get("last_ts")).cast(TIMESTAMP_NTZ).alias("last_ts")
        )
        for table, clicks_column in _CLICK_COLUMNS.items():
            label_columns = [
                lit(stage).alias("stage"),
                lit(table).alias("table_name"),
                cursor,
            ]
            metric_columns = [
                lit(1).alias("row_count"),
                col(clicks_column).alias("clicks"),
            ]
            label_structs.append(struct(*label_columns))
            table_dfs.append(
                snapshot.read(table).select(*label_columns, *metric_columns)
            )

    # Add a label-only row per table so that empty tables still appear in the result.
    labels_df = table_dfs[0].sparkSession.tvf.inline(array(*label_structs))
    return (
        reduce(DataFrame.union, table_dfs)
        .unionByName(labels_df, allowMissingColumns=True)
        .groupBy("stage", "table_name")
        .agg(*sum_columns("row_count", "clicks"), F.max("last_ts").alias("last_ts"))
    )


def get_campaign_control_totals(snapshot: Snapshot) -> DataFrame:
    """Join each campaign's raw table totals to its stored counters for reconciliation."""
    raw_totals_df = (
        snapshot.read(RAW_EVENTS_TABLE)
        .groupBy("campaign_id")
        .agg(
            count("*").alias("raw_rows"),
            count_distinct("event_id").alias("raw_event_ids"),
            F.sum("clicks").alias("raw_clicks"),
        )
    )
    counters_df = snapshot.read(CAMPAIGN_SUMMARY.table).select(
        "campaign_id", *CAMPAIGN_SUMMARY.additive
    )
    return raw_totals_df.join(counters_df, "campaign_id", "left")


def find_counter_mismatches(snapshot: Snapshot) -> DataFrame:
    """Return the stored counters that differ from totals recomputed from the raw table, with the difference.

    Refreshes and backfills cause no mismatches. Imported opening balances do, as do rows that were
    counted and later removed by compaction or expiry. This scans the entire raw table.
    """

    def compute_counter_diffs(summary: SummarySpec) -> DataFrame:
        stored_df = snapshot.read(summary.table).select(summary.key, *summary.additive)
        raw_df = snapshot.read(RAW_EVENTS_TABLE).filter(all_not_null(summary.key))
        raw_df = raw_df.select(
            summary.key,
            *[-col(source_column).cast(BIGINT) for source_column in summary.counters]
        )
        return (
            stored_df.union(raw_df)
            .groupBy(
                lit(summary.table).alias("table_name"),
                col(summary.key).cast(TEXT).alias("summary_key"),
            )
            .agg(*sum_columns(*summary.additive))
            .unpivot(
                ["table_name", "summary_key"], summary.additive, "counter", "surplus"
            )
        )

    return reduce(DataFrame.union, map(compute_counter_diffs, SUMMARIES)).filter(
        col("surplus") != 0
    )
