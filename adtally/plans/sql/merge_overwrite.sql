WITH incoming AS (
  SELECT job_id, campaign_id, industry, location FROM tracking_writes WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT i.*,
       CASE WHEN s.job_id IS NULL THEN 'inserted'
            WHEN s.campaign_id IS NOT DISTINCT FROM i.campaign_id
             AND s.industry IS NOT DISTINCT FROM i.industry
             AND s.location IS NOT DISTINCT FROM i.location THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM incoming i
LEFT JOIN job_postings s ON s.job_id = i.job_id
UNION ALL
SELECT job_id, campaign_id, industry, location, 'kept'
FROM job_postings
WHERE job_id NOT IN (SELECT job_id FROM incoming)
