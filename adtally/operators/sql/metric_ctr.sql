SELECT event_id, clicks, impressions, CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr
FROM tracking
