WITH standing AS (
  SELECT * FROM tracking_writes
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, write_id DESC) = 1
), current_versions AS (
  SELECT * FROM tracking WHERE event_id NOT IN (SELECT event_id FROM standing)
  UNION ALL BY NAME
  SELECT * EXCLUDE (write_id) FROM standing
), touched AS (
  SELECT ts FROM standing
  UNION
  SELECT ts FROM tracking WHERE event_id IN (SELECT event_id FROM standing)
)
SELECT ts::DATE AS event_date, publisher_id,
       count(*) AS event_count,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(apply_count), 0)::BIGINT AS applies,
       coalesce(sum(cost), 0) AS cost,
       bool_or(ts::DATE IN (SELECT ts::DATE FROM touched WHERE ts IS NOT NULL)) AS restated
FROM current_versions
WHERE ts IS NOT NULL
GROUP BY event_date, publisher_id
