SELECT day_of_week, sum(clicks)::BIGINT AS clicks, sum(apply_count)::BIGINT AS applies
FROM tracking
WHERE day_of_week IS NOT NULL
GROUP BY day_of_week
