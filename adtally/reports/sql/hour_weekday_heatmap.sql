WITH events AS (
  SELECT * FROM tracking WHERE publisher_id IS NOT NULL AND day_of_week BETWEEN 1 AND 7 AND hour BETWEEN 0 AND 23
), weekdays AS (
  SELECT publisher_id, unnest(range(1, 8))::INTEGER AS day_of_week FROM (SELECT DISTINCT publisher_id FROM events)
), cells AS (
  SELECT publisher_id, day_of_week, hour, count(event_id) AS event_count,
         coalesce(sum(impressions), 0)::BIGINT AS impressions,
         coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(apply_count), 0)::BIGINT AS applies
  FROM (SELECT *, unnest(range(24))::INTEGER AS hour FROM weekdays)
  LEFT JOIN events USING (publisher_id, day_of_week, hour)
  GROUP BY ALL
)
SELECT *, CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN sum(clicks) OVER grid > 0 THEN clicks / sum(clicks) OVER grid ELSE 0 END AS click_share
FROM cells
WINDOW grid AS (PARTITION BY publisher_id)
