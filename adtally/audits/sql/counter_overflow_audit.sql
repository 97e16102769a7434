WITH counters AS (
  SELECT campaign_id, coalesce(total_impressions, 0)::BIGINT AS opening_total, event_id, written_at,
         opening_total + (sum(coalesce(impressions, 0)) OVER arrival)::BIGINT AS total_at_overflow,
         opening_total + (sum(coalesce(impressions, 0)) OVER (PARTITION BY campaign_id))::BIGINT AS final_total
  FROM tracking
  LEFT JOIN campaign_state USING (campaign_id)
  WHERE campaign_id IS NOT NULL
  WINDOW arrival AS (PARTITION BY campaign_id ORDER BY written_at, event_id)
)
SELECT *
FROM counters
WHERE total_at_overflow > 2147483647
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY written_at, event_id) = 1
