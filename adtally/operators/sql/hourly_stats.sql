SELECT hour, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(apply_count)::BIGINT AS applies
FROM tracking
GROUP BY hour
