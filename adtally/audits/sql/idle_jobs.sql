SELECT j.job_id, j.campaign_id, j.industry, max(e.ts) AS last_shown,
       (DATE '2024-02-26' - last_shown::DATE)::INTEGER AS idle_days
FROM job_postings j
LEFT JOIN tracking e ON e.job_id = j.job_id AND e.impressions > 0 AND e.ts < TIMESTAMP '2024-02-26'
GROUP BY j.job_id, j.campaign_id, j.industry
HAVING count(*) FILTER (e.ts >= TIMESTAMP '2024-02-12') = 0
