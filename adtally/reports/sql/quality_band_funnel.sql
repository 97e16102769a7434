WITH bands AS (
  SELECT publisher_quality,
         CASE WHEN quality_score = 100 THEN 90
              WHEN quality_score BETWEEN 0 AND 99 THEN quality_score // 10 * 10 END AS score_band,
         count(*) AS event_count,
         coalesce(sum(impressions), 0)::BIGINT AS impressions,
         coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost), 0) AS cost,
         coalesce(sum(cost) FILTER (apply_count = 0), 0) AS fruitless_cost
  FROM tracking
  GROUP BY publisher_quality, score_band
)
SELECT *,
       CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks > 0 THEN applies / clicks ELSE 0 END AS apply_rate,
       CASE WHEN applies > 0 THEN cost / applies ELSE 0 END AS cpa
FROM bands
