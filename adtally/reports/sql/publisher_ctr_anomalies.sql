WITH days AS (
  SELECT publisher_id, ts::DATE AS event_date, sum(impressions)::BIGINT AS impressions,
         sum(clicks)::BIGINT AS clicks, sum(clicks) / sum(impressions) AS ctr
  FROM tracking
  WHERE publisher_id IS NOT NULL AND ts IS NOT NULL AND impressions > 0 AND clicks >= 0
  GROUP BY publisher_id, event_date
), baselines AS (
  SELECT *, (count(*) OVER recent)::INTEGER AS baseline_days,
         CASE WHEN baseline_days >= 7 THEN median(ctr) OVER recent END AS baseline_ctr
  FROM days
  WINDOW recent AS (PARTITION BY publisher_id ORDER BY event_date
                    RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, CASE WHEN baseline_ctr IS NULL THEN 'unknown'
               WHEN ctr > 2 * baseline_ctr THEN 'high'
               WHEN ctr < baseline_ctr / 2 THEN 'low'
               ELSE 'normal' END AS verdict
FROM baselines
