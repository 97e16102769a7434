WITH standing AS (
  SELECT * FROM tracking_writes
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, write_id DESC) = 1
), current_versions AS (
  SELECT * FROM tracking WHERE event_id NOT IN (SELECT event_id FROM standing)
  UNION ALL BY NAME
  SELECT * EXCLUDE (write_id) FROM standing
)
SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid,
       job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost,
       quality_score, device, hour, day_of_week, written_at
FROM current_versions
