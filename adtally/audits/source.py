"""Audit source events for data quality rule violations, duplicates and inconsistent spellings."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    least,
    make_valid_utf8,
    struct,
    xxhash64,
)

from adtally.functions.metrics import all_not_null, click_spend, safe_divide
from adtally.functions.times import time_buckets
from adtally.functions.totals import AMOUNT_COLUMNS
from adtally.operators.joins import null_safe_join
from adtally.schemas import DEVICES, EVENT_SCHEMA, TEXT, TIERS
from adtally.session import materialize

_CONTENT_COLUMNS = [name for name in EVENT_SCHEMA.names if name != "event_id"]
_NON_TEXT_COLUMNS = [field.name for field in EVENT_SCHEMA if field.dataType != TEXT]


def quality_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A comparison with null is not a violation."""
    buckets = time_buckets()
    return {
        **{f"null_{name}": col(name).isNull() for name in _CONTENT_COLUMNS},
        "negative_value": least(*AMOUNT_COLUMNS) < 0,
        "clicks_over_impressions": col("clicks") > col("impressions"),
        "applies_over_clicks": col("apply_count") > col("clicks"),
        "cost_mismatch": col("cost") != click_spend(),
        "score_range": ~col("quality_score").between(0, 100),
        "hour_mismatch": col("hour") != buckets["hour"],
        "weekday_mismatch": col("day_of_week") != buckets["day_of_week"],
        "unknown_device": ~col("device").isin(*DEVICES),
        "unknown_tier": ~col("publisher_traffic").isin(*TIERS)
        | ~col("publisher_quality").isin(*TIERS),
        "bid_range": ~col("bid").between(col("bid_lo"), col("bid_hi")),
    }


def count_rule_violations(events: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return the count and share of events that violate each rule, computed in a single pass."""
    rules = quality_rules()
    counts = events.join(
        publishers.select("publisher_id", "bid_lo", "bid_hi"), "publisher_id", "left"
    ).agg(
        count("*").alias("event_count"),
        *[count_if(is_violated).alias(name) for name, is_violated in rules.items()],
    )
    counts_by_rule = counts.unpivot(
        "event_count", list(rules), "rule_name", "violations"
    )
    return counts_by_rule.select(
        "rule_name",
        "violations",
        safe_divide("violations", "event_count").alias("share"),
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Find events that duplicate an earlier event under a new id, each with the id of the original.

    Only a hash of the timestamp and numeric columns is shuffled to find the few candidates. These are then
    compared on all content columns, so hash collisions cannot cause false positives.
    """
    hashed_events = events.filter(all_not_null("ts")).withColumn(
        "content_hash", xxhash64(*_NON_TEXT_COLUMNS)
    )
    duplicate_hashes = materialize(
        hashed_events.groupBy("content_hash").count().filter(col("count") > 1)
    )
    candidates = materialize(
        hashed_events.join(duplicate_hashes, "content_hash", "semi")
    )
    originals = candidates.groupBy(*_CONTENT_COLUMNS).agg(
        F.min(struct("written_at", "event_id"))["event_id"].alias("original_event_id"),
        count("*").alias("copies"),
    )
    return (
        null_safe_join(candidates, originals, _CONTENT_COLUMNS)
        .filter(col("event_id") != col("original_event_id"))
        .select("event_id", "original_event_id", "copies", "campaign_id", "cost")
    )


def find_spelling_variants(
    events: DataFrame,
    columns: Sequence[str] = ("publisher_name", "industry", "location", "device"),
) -> DataFrame:
    """Find values that differ from the most common spelling only in case, surrounding whitespace or Unicode form.

    Summaries group by exact string value, so each variant produces a separate row. Frequency ties go to
    the spelling that sorts last. Only distinct spellings are passed to the Python UDF, which normalizes
    them for Unicode canonical caseless matching.
    """

    @arrow_udf("string")
    def normalize_spelling(spellings: pa.Array) -> pa.Array:
        decomposed = (
            unicodedata.normalize("NFD", spelling.strip())
            for spelling in spellings.to_pylist()
        )
        return pa.array(
            [
                unicodedata.normalize("NFD", spelling.casefold())
                for spelling in decomposed
            ],
            pa.string(),
        )

    spelling_counts = materialize(
        events.unpivot([], list(columns), "column_name", "spelling")
        .filter(all_not_null("spelling"))
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("event_count"))
        .withColumn("meaning", normalize_spelling(make_valid_utf8("spelling")))
    )
    most_common_spellings = spelling_counts.groupBy("column_name", "meaning").agg(
        F.max(struct("event_count", "spelling"))["spelling"].alias("usual_spelling")
    )
    return (
        spelling_counts.join(most_common_spellings, ["column_name", "meaning"])
        .filter(col("spelling") != col("usual_spelling"))
        .select("column_name", "spelling", "usual_spelling", "event_count")
    )
