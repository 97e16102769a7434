"""The five reporting summaries. Each summary's schema, aggregation and merge logic are derived from one spec."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, when
from pyspark.sql.types import StructType

from adtally.functions.metrics import all_not_null
from adtally.functions.totals import traffic_totals
from adtally.schemas import BIGINT, DOUBLE, EVENT_SCHEMA, TEXT, build_schema


@dataclass(frozen=True)
class SummarySpec:
    """Specification of a summary table with one row per value of ``key``.

    ``counters`` and ``averages`` map event columns to summary columns. Counters are summed across
    batches. Averages are unweighted means over the events of the latest batch that contained the key.
    ``caption`` is a descriptive column that can change over time, such as a publisher's name.
    """

    table: str
    label: str
    key: str
    counters: Mapping[str, str]
    averages: Mapping[str, str] = field(default_factory=dict)
    caption: str | None = None

    @property
    def group_columns(self) -> list[str]:
        return [self.key, self.caption] if self.caption else [self.key]

    @property
    def additive(self) -> list[str]:
        """The columns that are summed on merge."""
        return list(self.counters.values())

    @property
    def overwritten(self) -> list[str]:
        """The columns that are overwritten on merge, with the caption first."""
        return [*self.group_columns[1:], *self.averages.values()]

    @property
    def schema(self) -> StructType:
        return build_schema(
            **{name: EVENT_SCHEMA[name].dataType for name in self.group_columns},
            **dict.fromkeys(self.counters.values(), BIGINT),
            **dict.fromkeys(self.averages.values(), DOUBLE),
        )

    def aggregate(self, enriched_df: DataFrame, *extra_group_columns: str) -> DataFrame:
        """Aggregate one batch by key, caption and ``extra_group_columns``, including the null key."""
        return enriched_df.groupBy(*self.group_columns, *extra_group_columns).agg(
            *[
                expr(f"sum({source}) AS {name}")
                for source, name in self.counters.items()
            ],
            *[
                expr(f"avg({source}) AS {name}")
                for source, name in self.averages.items()
            ],
        )

    def delta(self, enriched_df: DataFrame) -> DataFrame:
        """Return one batch's delta for the stored table, with exactly one row per non-null key.

        If a key has several captions, counters are summed over all of them and averages come from the greatest caption.
        """
        aggregated_df = self.aggregate(enriched_df.filter(col(self.key).isNotNull()))
        if not self.caption:
            return aggregated_df
        per_key_df = aggregated_df.groupBy(self.key).agg(
            *[expr(f"sum({name}) AS {name}") for name in self.additive],
            F.max(struct(*self.overwritten)).alias("winner"),
        )
        return per_key_df.select("*", "winner.*").select(*self.schema.names)


_VOLUME_COUNTERS = {
    "impressions": "total_impressions",
    "clicks": "total_clicks",
    "apply_count": "total_applies",
}
_EFFICIENCY_AVERAGES = {name: f"avg_{name}" for name in ("ctr", "cpc", "cpa", "roi")}
_RESPONSE_COUNTERS = {"clicks": "clicks", "apply_count": "applies"}

CAMPAIGN_SUMMARY = SummarySpec(
    "campaign_summary",
    "campaign",
    "campaign_id",
    _VOLUME_COUNTERS,
    _EFFICIENCY_AVERAGES,
)
PUBLISHER_SUMMARY = SummarySpec(
    "publisher_summary",
    "publisher",
    "publisher_id",
    _VOLUME_COUNTERS,
    {"quality_score": "avg_quality_score", **_EFFICIENCY_AVERAGES},
    caption="publisher_name",
)
INDUSTRY_SUMMARY = SummarySpec(
    "industry_summary",
    "industry",
    "industry",
    {"clicks": "clicks", "apply_count": "applications"},
    {"quality_score": "quality"},
)
HOURLY_SUMMARY = SummarySpec(
    "hourly_stats", "hour", "hour", {"impressions": "impressions", **_RESPONSE_COUNTERS}
)
WEEKDAY_SUMMARY = SummarySpec(
    "daily_stats", "weekday", "day_of_week", _RESPONSE_COUNTERS
)

SUMMARIES = (
    CAMPAIGN_SUMMARY,
    PUBLISHER_SUMMARY,
    INDUSTRY_SUMMARY,
    HOURLY_SUMMARY,
    WEEKDAY_SUMMARY,
)

NULL_KEY_GROUP_SCHEMA = build_schema(
    table_name=TEXT,
    event_count=BIGINT,
    impressions=BIGINT,
    clicks=BIGINT,
    applies=BIGINT,
)


def unkeyed_groups(
    events: DataFrame, table_keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return per-table totals for the events that are excluded from that table because of a null key.

    ``table_keys`` maps each table to its key columns and defaults to the five summaries.
    """
    table_keys = table_keys or {summary.table: [summary.key] for summary in SUMMARIES}
    null_key_conditions = {
        table: ~all_not_null(*keys) for table, keys in table_keys.items()
    }
    affected_tables = array(
        *[
            when(has_null_key, table)
            for table, has_null_key in null_key_conditions.items()
        ]
    )
    return (
        events.filter(reduce(or_, null_key_conditions.values()))
        .withColumn("table_name", explode(affected_tables))
        .filter(all_not_null("table_name"))
        .groupBy("table_name")
        .agg(*traffic_totals(*NULL_KEY_GROUP_SCHEMA.names[1:]))
    )


def null_key_totals() -> Column:
    """Build a single aggregate expression that returns ``unkeyed_groups`` for the five summaries as a JSON array."""
    counters = {
        "event_count": "1",
        **{name: source for source, name in HOURLY_SUMMARY.counters.items()},
    }

    def build_totals_sql(summary: SummarySpec) -> str:
        has_null_key = f"{summary.key} IS NULL"
        sums = (
            f"COALESCE(SUM(IF({has_null_key}, {source}, 0)), 0) AS {name}"
            for name, source in counters.items()
        )
        return f"struct('{summary.table}' AS table_name, {', '.join(sums)})"

    return expr(
        f"to_json(filter(array({', '.join(map(build_totals_sql, SUMMARIES))}), one -> one.event_count > 0))"
    )


def union_summaries(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Load the five summaries with ``read_table`` and union them into a common schema. Missing measures are null."""
    measure_groups = (
        (HOURLY_SUMMARY.counters, BIGINT),
        ({"quality_score": "avg_quality", **_EFFICIENCY_AVERAGES}, DOUBLE),
    )

    def read_with_common_schema(summary: SummarySpec) -> DataFrame:
        column_mapping = {**summary.counters, **summary.averages}
        return read_table(summary.table).select(
            lit(summary.label).alias("summary"),
            col(summary.key).cast("string").alias("summary_key"),
            *[
                (
                    col(column_mapping[source])
                    if source in column_mapping
                    else lit(None).cast(data_type)
                ).alias(name)
                for measures, data_type in measure_groups
                for source, name in measures.items()
            ],
        )

    return reduce(DataFrame.union, map(read_with_common_schema, SUMMARIES))
