WITH taken AS (
  SELECT *, 1 AS batch FROM tracking
), enriched AS (
  SELECT *,
         CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
         CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
         CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
         CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
  FROM taken
), keyed AS (
  SELECT 'campaign' AS summary, campaign_id::VARCHAR AS summary_key, NULL AS caption, * FROM enriched
  UNION ALL SELECT 'publisher', publisher_id::VARCHAR, publisher_name, * FROM enriched
  UNION ALL SELECT 'industry', industry, NULL, * FROM enriched
  UNION ALL SELECT 'hour', hour::VARCHAR, NULL, * FROM enriched
  UNION ALL SELECT 'weekday', day_of_week::VARCHAR, NULL, * FROM enriched
), marked AS (
  SELECT *,
         rank() OVER (PARTITION BY summary, summary_key ORDER BY batch DESC, caption DESC NULLS LAST) = 1 AS is_last
  FROM keyed
  WHERE summary_key IS NOT NULL
)
SELECT summary, summary_key,
       (sum(impressions) FILTER (summary NOT IN ('industry', 'weekday')))::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks,
       sum(apply_count)::BIGINT AS applies,
       avg(quality_score) FILTER (is_last AND summary IN ('publisher', 'industry')) AS avg_quality,
       avg(ctr) FILTER (is_last AND summary IN ('campaign', 'publisher')) AS avg_ctr,
       avg(cpc) FILTER (is_last AND summary IN ('campaign', 'publisher')) AS avg_cpc,
       avg(cpa) FILTER (is_last AND summary IN ('campaign', 'publisher')) AS avg_cpa,
       avg(roi) FILTER (is_last AND summary IN ('campaign', 'publisher')) AS avg_roi
FROM marked
GROUP BY summary, summary_key
