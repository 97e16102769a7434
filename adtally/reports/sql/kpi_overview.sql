WITH totals AS (
  SELECT period_name, count(event_id) AS event_count,
         count(DISTINCT campaign_id) AS campaign_count, count(DISTINCT job_id) AS job_count,
         coalesce(sum(impressions), 0)::BIGINT AS impressions,
         coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost), 0) AS cost
  FROM (VALUES ('1d', 1), ('7d', 7), ('28d', 28), ('all', NULL)) AS periods(period_name, days)
  LEFT JOIN tracking
    ON days IS NULL OR (ts >= TIMESTAMP '2024-02-26' - to_days(days) AND ts < TIMESTAMP '2024-02-26')
  GROUP BY period_name
)
SELECT *,
       CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
       CASE WHEN applies > 0 THEN cost / applies ELSE 0 END AS cpa,
       CASE WHEN cost > 0 THEN applies / cost ELSE 0 END AS roi
FROM totals
