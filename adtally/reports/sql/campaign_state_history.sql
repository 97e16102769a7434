WITH events AS (
  SELECT *, written_at::DATE AS batch_date, CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr
  FROM tracking
  WHERE campaign_id IS NOT NULL
)
SELECT campaign_id, batch_date, count(*) OVER batch AS batch_events,
       (sum(impressions) OVER so_far)::BIGINT AS total_impressions,
       (sum(clicks) OVER so_far)::BIGINT AS total_clicks,
       (sum(apply_count) OVER so_far)::BIGINT AS total_applies,
       avg(ctr) OVER batch AS batch_avg_ctr, avg(ctr) OVER so_far AS lifetime_avg_ctr
FROM events
WINDOW batch AS (PARTITION BY campaign_id, batch_date), so_far AS (PARTITION BY campaign_id ORDER BY batch_date)
QUALIFY row_number() OVER batch = 1
