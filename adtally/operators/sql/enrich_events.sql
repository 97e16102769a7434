SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid,
       job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost,
       quality_score, device, hour, day_of_week,
       CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
       CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
       CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
FROM tracking
