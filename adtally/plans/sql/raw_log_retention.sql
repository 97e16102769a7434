WITH received AS (
  SELECT ts, campaign_id, impressions, clicks, apply_count, cost FROM tracking
  UNION ALL
  SELECT ts, campaign_id, impressions, clicks, apply_count, cost FROM tracking_writes
)
SELECT ts::DATE AS event_date, campaign_id,
       count(*) FILTER (ts < TIMESTAMP '2024-02-19') AS expired_rows,
       count(*) FILTER (ts IS NULL OR ts >= TIMESTAMP '2024-02-19') AS raw_rows,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(apply_count), 0)::BIGINT AS applies, coalesce(sum(cost), 0) AS cost
FROM received
GROUP BY ALL
