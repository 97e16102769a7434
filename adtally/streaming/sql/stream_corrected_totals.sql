WITH standing AS (
  SELECT * FROM tracking_writes
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, write_id DESC) = 1
), histories AS (
  SELECT event_id, count(DISTINCT write_id) AS writes FROM tracking_writes GROUP BY event_id
)
SELECT publisher_id, count(*) AS event_count, count(*) FILTER (writes > 1) AS rewritten_events,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(apply_count), 0)::BIGINT AS applies,
       coalesce(sum(cost), 0) AS cost
FROM standing
JOIN histories USING (event_id)
GROUP BY publisher_id
