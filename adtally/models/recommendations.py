"""Recommend publishers that a campaign has not used yet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
)

from adtally.functions.metrics import all_not_null
from adtally.operators.joins import null_safe_join
from adtally.session import materialize


def recommend_publishers(
    events: DataFrame, top_k: int = 5, prior_campaigns: float = 20.0
) -> DataFrame:
    """Return each campaign's ``top_k`` unused publishers, ranked by popularity in its primary industry.

    ``score`` is the share of the industry's campaigns that use the publisher, shrunk towards its share
    among all campaigns as if the industry had ``prior_campaigns`` more campaigns.

    This avoids a cross join of campaigns and publishers. For a campaign that has used n publishers, the
    best unused ones are within the top ``n + top_k`` of the industry ranking and of the overall ranking,
    because a publisher that is new to the industry is scored by its overall share alone.
    """
    valid_events = events.filter(all_not_null("campaign_id", "publisher_id"))
    usage = materialize(
        valid_events.groupBy("campaign_id", "publisher_id", "industry").count()
    )
    used_pairs = usage.select("campaign_id", "publisher_id").distinct()
    campaigns = materialize(_build_campaign_profiles(usage))
    overall_ranking, industry_ranking = _build_rankings(
        used_pairs, campaigns, prior_campaigns
    )

    industry_sizes = campaigns.groupBy("industry").agg(
        (count("*") + prior_campaigns).alias("peers")
    )
    max_rank = (col("used") + top_k).cast("int")
    candidate_ranks = null_safe_join(
        campaigns, industry_sizes, ["industry"]
    ).withColumn("place", explode(sequence(lit(1), max_rank)))
    candidates = (
        null_safe_join(candidate_ranks, industry_ranking, ["industry", "place"])
        .unionByName(candidate_ranks.join(overall_ranking, "place"))
        .groupBy("campaign_id", "publisher_id")
        .agg(F.max(col("support") / col("peers")).alias("score"))
        .join(used_pairs, ["campaign_id", "publisher_id"], "anti")
    )
    top_candidates = _rank_publishers(candidates, "score", "campaign_id").filter(
        col("place") <= top_k
    )
    return top_candidates.select("campaign_id", "place", "publisher_id", "score")


def _build_campaign_profiles(usage: DataFrame) -> DataFrame:
    """Return each campaign's primary ``industry`` by event count, and its distinct publisher count as ``used``."""
    primary_industries = (
        usage.groupBy("campaign_id", "industry")
        .agg(F.sum("count").alias("count"))
        .groupBy("campaign_id")
        .agg(F.max(struct("count", "industry"))["industry"].alias("industry"))
    )
    publisher_counts = usage.groupBy("campaign_id").agg(
        count_distinct("publisher_id").alias("used")
    )
    return primary_industries.join(publisher_counts, "campaign_id")


def _build_rankings(
    used_pairs: DataFrame, campaigns: DataFrame, prior_campaigns: float
) -> tuple[DataFrame, DataFrame]:
    """Rank publishers by ``support``, both overall (prior only) and per industry (prior plus campaign count)."""
    campaign_counts = materialize(
        used_pairs.join(campaigns, "campaign_id")
        .groupBy("industry", "publisher_id")
        .count()
    )
    prior = F.sum("count") * prior_campaigns / max(campaigns.count(), 1)
    overall = campaign_counts.groupBy("publisher_id").agg(prior.alias("support"))
    by_industry = campaign_counts.join(overall, "publisher_id").withColumn(
        "support", col("support") + col("count")
    )
    return _rank_publishers(overall, "support"), _rank_publishers(
        by_industry.drop("count"), "support", "industry"
    )


def _rank_publishers(
    publishers: DataFrame, score_column: str, *partition_keys: str
) -> DataFrame:
    """Rank publishers by descending score within each partition, which has at most one row per publisher."""
    window = Window.partitionBy(*partition_keys).orderBy(
        desc(score_column), "publisher_id"
    )
    return publishers.withColumn("place", row_number().over(window))
