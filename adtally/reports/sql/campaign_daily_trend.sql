WITH events AS (
  SELECT *, ts::DATE AS event_date FROM tracking WHERE campaign_id IS NOT NULL AND ts IS NOT NULL
), calendar AS (
  SELECT campaign_id, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
  FROM events
  GROUP BY campaign_id
), days AS (
  SELECT campaign_id, event_date,
         coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost), 0) AS cost
  FROM calendar
  LEFT JOIN events USING (campaign_id, event_date)
  GROUP BY campaign_id, event_date
)
SELECT *, (sum(clicks) OVER week)::BIGINT AS clicks_7d, (sum(applies) OVER week)::BIGINT AS applies_7d,
       sum(cost) OVER week AS cost_7d,
       CASE WHEN applies_7d > 0 THEN cost_7d / applies_7d ELSE 0 END AS cpa_7d
FROM days
WINDOW week AS (PARTITION BY campaign_id ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
