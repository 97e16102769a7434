SELECT job_id, event_id, campaign_id, industry, location
FROM (SELECT DISTINCT * FROM ad_reports)
LEFT JOIN job_postings USING (job_id)
