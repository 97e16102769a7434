WITH enriched AS (
  SELECT *,
         CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
         CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
         CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
         CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
  FROM tracking
), sides AS (
  SELECT 2 AS side, campaign_id,
         sum(impressions)::BIGINT AS total_impressions,
         sum(clicks)::BIGINT AS total_clicks,
         sum(apply_count)::BIGINT AS total_applies,
         avg(ctr) AS avg_ctr,
         avg(cpc) AS avg_cpc,
         avg(cpa) AS avg_cpa,
         avg(roi) AS avg_roi
  FROM enriched
  WHERE campaign_id IS NOT NULL
  GROUP BY campaign_id
  UNION ALL BY NAME
  SELECT 1 AS side, * FROM campaign_state
)
SELECT campaign_id,
       sum(total_impressions)::BIGINT AS total_impressions,
       sum(total_clicks)::BIGINT AS total_clicks,
       sum(total_applies)::BIGINT AS total_applies,
       first(avg_ctr ORDER BY side DESC) AS avg_ctr,
       first(avg_cpc ORDER BY side DESC) AS avg_cpc,
       first(avg_cpa ORDER BY side DESC) AS avg_cpa,
       first(avg_roi ORDER BY side DESC) AS avg_roi
FROM sides
GROUP BY campaign_id
