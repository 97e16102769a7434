WITH spread AS (
  SELECT *, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
  FROM tracking
  WHERE ts IS NOT NULL AND campaign_id IS NOT NULL
), windows AS (
  SELECT campaign_id, window_start,
         count(*) AS event_count,
         coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost), 0) AS cost
  FROM spread
  GROUP BY ALL
)
SELECT *, CASE WHEN applies > 0 THEN cost / applies ELSE 0 END AS cpa, cost > 0 AND applies <= 0 AS fruitless
FROM windows
