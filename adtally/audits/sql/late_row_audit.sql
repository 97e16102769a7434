WITH seen AS (
  SELECT *, CASE WHEN written_at = date_trunc('hour', written_at) THEN written_at
                 ELSE date_trunc('hour', written_at) + INTERVAL 1 HOUR END AS run
  FROM tracking
), cursors AS (
  SELECT *, max(ts) OVER (ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS last_ts
  FROM seen
), marked AS (
  SELECT *, last_ts IS NOT NULL AND NOT coalesce(ts > last_ts, false) AS lost FROM cursors
)
SELECT publisher_id, count(*) AS event_count, count(*) FILTER (lost) AS lost_events,
       lost_events / event_count AS lost_share,
       coalesce(sum(clicks) FILTER (lost), 0)::BIGINT AS lost_clicks,
       coalesce(sum(apply_count) FILTER (lost), 0)::BIGINT AS lost_applies,
       coalesce(sum(cost) FILTER (lost), 0) AS lost_cost
FROM marked
GROUP BY publisher_id
