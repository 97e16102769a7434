WITH staged AS (
  SELECT * FROM (VALUES ('loaded'), ('reset'), ('reloaded')) AS stages(stage)
  LEFT JOIN tracking ON stage = 'reloaded' OR (stage = 'loaded' AND written_at <= TIMESTAMP '2024-02-12')
)
SELECT stage, 'raw_events' AS table_name, count(event_id) AS row_count,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, max(ts) AS last_ts
FROM staged GROUP BY stage
UNION ALL
SELECT stage, 'campaign_summary', count(DISTINCT campaign_id),
       coalesce(sum(clicks) FILTER (campaign_id IS NOT NULL), 0)::BIGINT, max(ts)
FROM staged GROUP BY stage
UNION ALL
SELECT stage, 'publisher_summary', count(DISTINCT publisher_id),
       coalesce(sum(clicks) FILTER (publisher_id IS NOT NULL), 0)::BIGINT, max(ts)
FROM staged GROUP BY stage
UNION ALL
SELECT stage, 'industry_summary', count(DISTINCT industry),
       coalesce(sum(clicks) FILTER (industry IS NOT NULL), 0)::BIGINT, max(ts)
FROM staged GROUP BY stage
UNION ALL
SELECT stage, 'hourly_stats', count(DISTINCT hour),
       coalesce(sum(clicks) FILTER (hour IS NOT NULL), 0)::BIGINT, max(ts)
FROM staged GROUP BY stage
UNION ALL
SELECT stage, 'daily_stats', count(DISTINCT day_of_week),
       coalesce(sum(clicks) FILTER (day_of_week IS NOT NULL), 0)::BIGINT, max(ts)
FROM staged GROUP BY stage
