WITH enriched AS (
  SELECT *,
         CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
         CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
         CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
         CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
  FROM tracking
), marked AS (
  SELECT *, rank() OVER (PARTITION BY publisher_id
                         ORDER BY coalesce(ts > TIMESTAMP '2024-02-12', false) DESC,
                                  publisher_name DESC NULLS LAST) = 1 AS is_last
  FROM enriched
  WHERE publisher_id IS NOT NULL
)
SELECT publisher_id, max(publisher_name) FILTER (is_last) AS publisher_name,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(apply_count)::BIGINT AS total_applies,
       avg(quality_score) FILTER (is_last) AS avg_quality_score,
       avg(ctr) FILTER (is_last) AS avg_ctr,
       avg(cpc) FILTER (is_last) AS avg_cpc,
       avg(cpa) FILTER (is_last) AS avg_cpa,
       avg(roi) FILTER (is_last) AS avg_roi
FROM marked
GROUP BY publisher_id
