"""Per-event metrics: the four efficiency ratios, spend and the quality score."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnan, least, lit, when

# Base quality score per publisher tier, and the default for an unknown or null tier.
TIER_SCORES = {"LOW": 30, "MED": 60, "HIGH": 85}
UNKNOWN_TIER_SCORE = 50


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def safe_divide(
    numerator: Column | str, denominator: Column | str, otherwise: float | None = 0.0
) -> Column:
    """Return the quotient, or ``otherwise`` when the denominator is zero, negative or null."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator).otherwise(
        otherwise
    )


def efficiency_ratios(applies_column: str = "apply_count") -> dict[str, Column]:
    """Return click-through rate, cost per click, cost per application and applications per unit of cost."""
    return {
        "ctr": safe_divide("clicks", "impressions"),
        "cpc": safe_divide("cost", "clicks"),
        "cpa": safe_divide("cost", applies_column),
        "roi": safe_divide(applies_column, "cost"),
    }


def has_plausible_clicks() -> Column:
    """Check that ``impressions`` is positive and ``clicks`` is between 0 and ``impressions``."""
    return (col("impressions") > 0) & col("clicks").between(0, col("impressions"))


def click_spend(clicks: Column | str = "clicks", bid: Column | str = "bid") -> Column:
    """Compute pay-per-click spend, multiplying in 64 bits to avoid overflow."""
    return (as_column(clicks).cast("bigint") * as_column(bid)).cast("double")


def quality_score(tier: Column | str, offset: Column | str) -> Column:
    """Return the tier's base score plus ``offset`` as an integer clamped to 0-100; null for a null or NaN offset."""
    tier, offset = as_column(tier), as_column(offset)
    tier_cases = [when(tier == name, score) for name, score in TIER_SCORES.items()]
    score = coalesce(*tier_cases, lit(UNKNOWN_TIER_SCORE)) + offset
    # Clamp before casting, because the cast would overflow on an extreme offset.
    clamped = least(greatest(score, lit(0.0)), lit(100.0)).cast("int")
    return when(offset.isNotNull() & ~isnan(offset), clamped)


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = as_column(value)
    return when(F.abs(value) < float("inf"), value)
