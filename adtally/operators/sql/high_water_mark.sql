SELECT count(*) AS event_count, max(ts) AS last_ts
FROM tracking
