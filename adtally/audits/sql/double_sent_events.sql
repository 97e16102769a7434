SELECT event_id, first_value(event_id) OVER copies AS original_event_id, count(*) OVER copies AS copies,
       campaign_id, cost
FROM tracking
WHERE ts IS NOT NULL
WINDOW copies AS (
  PARTITION BY ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid,
               job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost,
               quality_score, device, hour, day_of_week
  ORDER BY written_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY event_id <> original_event_id
