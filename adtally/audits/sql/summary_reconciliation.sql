WITH standing AS (
  SELECT * FROM tracking_writes
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, write_id DESC) = 1
), versions AS (
  SELECT campaign_id, clicks, apply_count, true AS counted,
         event_id NOT IN (SELECT event_id FROM standing) AS stands, false AS is_rewrite
  FROM tracking
  UNION ALL
  SELECT campaign_id, clicks, apply_count,
         coalesce(ts > (SELECT max(ts) FROM tracking) OR (SELECT max(ts) FROM tracking) IS NULL, false),
         true, event_id IN (SELECT event_id FROM tracking)
  FROM standing
)
SELECT campaign_id,
       coalesce(sum(clicks) FILTER (counted), 0)::BIGINT AS counted_clicks,
       coalesce(sum(clicks) FILTER (stands), 0)::BIGINT AS source_clicks,
       coalesce(sum(apply_count) FILTER (counted), 0)::BIGINT AS counted_applies,
       coalesce(sum(apply_count) FILTER (stands), 0)::BIGINT AS source_applies,
       count(*) FILTER (counted AND is_rewrite) AS recounted,
       count(*) FILTER (NOT counted) AS missed,
       counted_clicks = source_clicks AND counted_applies = source_applies AS balanced
FROM versions
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
