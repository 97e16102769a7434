SELECT industry, sum(clicks)::BIGINT AS clicks, sum(apply_count)::BIGINT AS applications,
       avg(quality_score) AS quality
FROM tracking
GROUP BY industry
