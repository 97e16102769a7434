WITH standing AS (
  SELECT * FROM tracking_writes
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, write_id DESC) = 1
), current_versions AS (
  SELECT * FROM tracking WHERE event_id NOT IN (SELECT event_id FROM standing)
  UNION ALL BY NAME
  SELECT * EXCLUDE (write_id) FROM standing
), replaced AS (
  SELECT campaign_id, count(*) AS versions FROM tracking SEMI JOIN standing USING (event_id) GROUP BY campaign_id
)
SELECT campaign_id,
       count(*) AS event_count,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(apply_count), 0)::BIGINT AS applies,
       coalesce(sum(cost), 0) AS cost,
       coalesce(max(versions), 0) AS retracted
FROM current_versions
LEFT JOIN replaced USING (campaign_id)
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
