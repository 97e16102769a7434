WITH windows AS (
  SELECT publisher_id, date_trunc('hour', ts) AS window_start,
         count(*) AS event_count,
         coalesce(sum(impressions), 0)::BIGINT AS impressions,
         coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost), 0) AS cost
  FROM tracking
  WHERE ts IS NOT NULL
  GROUP BY ALL
)
SELECT *, CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr
FROM windows
