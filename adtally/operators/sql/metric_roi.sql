SELECT event_id, apply_count, cost, CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
FROM tracking
