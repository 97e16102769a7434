SELECT event_id, cost, clicks, CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc
FROM tracking
