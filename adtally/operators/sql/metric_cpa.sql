SELECT event_id, cost, apply_count, CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa
FROM tracking
