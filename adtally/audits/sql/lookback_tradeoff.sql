WITH seen AS (
  SELECT *, CASE WHEN written_at = date_trunc('hour', written_at) THEN written_at
                 ELSE date_trunc('hour', written_at) + INTERVAL 1 HOUR END AS run
  FROM tracking
), cursors AS (
  SELECT *, max(ts) OVER (ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS last_ts
  FROM seen
)
SELECT lookback_minutes, count(event_id) AS lost_events,
       lost_events / greatest((SELECT count(*) FROM tracking), 1) AS lost_share,
       coalesce(sum(cost), 0) AS lost_cost
FROM (VALUES (0), (5), (60), (360), (1440), (4320), (10080)) AS choices(lookback_minutes)
LEFT JOIN cursors ON last_ts IS NOT NULL AND NOT coalesce(ts > last_ts - to_minutes(lookback_minutes), false)
GROUP BY lookback_minutes
