WITH first_run AS (
  SELECT max(ts) AS last_ts FROM tracking WHERE written_at <= TIMESTAMP '2024-02-12'
), marked AS (
  SELECT *, coalesce(written_at <= TIMESTAMP '2024-02-12'
                     OR ts > (SELECT last_ts FROM first_run)
                     OR (SELECT last_ts FROM first_run) IS NULL, false) AS taken
  FROM tracking
)
SELECT campaign_id,
       count(*) FILTER (NOT taken) AS recovered_events,
       (sum(clicks) FILTER (taken))::BIGINT AS clicks_before,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(apply_count)::BIGINT AS total_applies
FROM marked
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
