SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid,
       job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost,
       quality_score, device, hour, day_of_week
FROM tracking
WHERE ts > TIMESTAMP '2024-02-19'
