"""Reallocate each campaign's spend across its publishers to maximize expected applications."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from adtally.functions.metrics import all_not_null, finite_or_null, safe_divide
from adtally.functions.totals import traffic_totals
from adtally.session import materialize

_MIN_YIELD = 1e-30
_BISECTION_ITERATIONS = 45


def reallocate_budgets(
    events: DataFrame,
    publishers: DataFrame,
    max_shift: float = 0.3,
    elasticity: float = 0.7,
    prior_applies: float = 10.0,
) -> DataFrame:
    """Return the ``proposed_cost`` and expected gain in applications for each campaign and paid publisher.

    Each campaign's total spend is preserved, and no publisher's spend changes by a fraction above ``max_shift``.
    Applications are modelled as proportional to ``spend ** elasticity``, so returns diminish and the optimal
    allocation equalizes marginal returns across all publishers that are not at a bound. Spend is unchanged for
    publishers that are no longer in ``publishers``.
    """
    if not (0 < elasticity < 1 and 0 <= max_shift <= 1):
        raise ValueError(
            "elasticity must lie strictly between 0 and 1, and max_shift from 0 to 1"
        )
    listed_publishers = publishers.select(
        "publisher_id", "publisher_name", lit(True).alias("listed")
    )
    # Marginal returns are equal when each spend is scaled in proportion to exp(log_weight), stored as "pull".
    log_weight = log(greatest("yield", lit(_MIN_YIELD))) / (1 - elasticity)
    placements = materialize(
        _estimate_yields(events, prior_applies)
        .join(listed_publishers, "publisher_id", "left")
        .withColumn("pull", log_weight)
    )
    multiplier = when(
        col("listed"), _spend_multiplier(col("pull"), col("margin"), max_shift)
    ).otherwise(1.0)
    expected_applies = col("yield") * col("cost")
    return placements.join(
        _solve_break_even_margins(placements.filter("listed"), max_shift),
        "campaign_id",
        "left",
    ).select(
        "campaign_id",
        "publisher_id",
        "publisher_name",
        "applies",
        col("cost").alias("current_cost"),
        (col("cost") * multiplier).alias("proposed_cost"),
        expected_applies.alias("expected_applies"),
        (expected_applies * (F.pow(multiplier, elasticity) - 1)).alias("expected_gain"),
    )


def _spend_multiplier(log_weight: Column, margin: Column, max_shift: float) -> Column:
    """Return a publisher's clamped spend multiplier: above 1 if ``log_weight`` exceeds the campaign's ``margin``."""
    return least(
        greatest(exp(log_weight - margin), lit(1 - max_shift)), lit(1 + max_shift)
    )


def _solve_break_even_margins(placements: DataFrame, max_shift: float) -> DataFrame:
    """Solve for each campaign's budget-neutral ``margin``. Collects at most one entry per listed publisher."""

    def net_spend_change(margin: Column) -> Column:
        return aggregate(
            "options",
            lit(0.0),
            lambda acc, x: acc
            + x.cost * (_spend_multiplier(x.pull, margin, max_shift) - 1),
        )

    campaigns = placements.groupBy("campaign_id").agg(
        collect_list(struct("cost", "pull")).alias("options"),
        F.min("pull").alias("weakest"),
        F.max("pull").alias("strongest"),
    )
    return campaigns.select(
        "campaign_id",
        _bisect(net_spend_change, col("weakest"), col("strongest")).alias("margin"),
    )


def _bisect(
    decreasing_fn: Callable[[Column], Column], low: Column, high: Column
) -> Column:
    """Find the root of a decreasing function between ``low`` and ``high`` by bisection."""

    def update_lower_bound(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + (high - low) * F.pow(0.5, iteration)
        return when(decreasing_fn(midpoint) > 0, midpoint).otherwise(lower_bound)

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), low, update_lower_bound
    )


def _estimate_yields(events: DataFrame, prior_applies: float) -> DataFrame:
    """Estimate applications per unit cost for each campaign and publisher.

    Estimates are smoothed so that small, noisy samples do not attract budget. The prior is the publisher's overall
    yield scaled by the campaign's relative performance, and the pair's own data gains weight as it accumulates.
    """
    placements = materialize(
        events.filter(
            all_not_null("campaign_id", "publisher_id", "apply_count")
            & finite_or_null("cost").isNotNull()
        )
        .groupBy("campaign_id", "publisher_id")
        .agg(*traffic_totals("applies", "cost"))
        .filter(col("cost") > 0)
    )
    applies = greatest("applies", lit(0))
    campaign_window = Window.partitionBy("campaign_id")
    expected_applies = col("yield") * col("cost")
    baseline_yields = materialize(
        placements.groupBy("publisher_id").agg(
            safe_divide(F.sum(applies), F.sum("cost")).alias("yield")
        )
    )
    campaign_effect = (F.sum(applies).over(campaign_window) + prior_applies) / (
        F.sum(expected_applies).over(campaign_window) + prior_applies
    )
    placement_effect = (applies + prior_applies) / (expected_applies + prior_applies)
    return (
        placements.join(baseline_yields, "publisher_id")
        .withColumn("yield", col("yield") * campaign_effect)
        .withColumn("yield", col("yield") * placement_effect)
    )
