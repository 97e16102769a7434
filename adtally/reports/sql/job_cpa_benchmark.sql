WITH totals AS (
  SELECT job_id, coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS cost
  FROM tracking
  WHERE job_id IS NOT NULL
  GROUP BY job_id
), jobs AS (
  SELECT job_id, industry, applies, cost, cost / applies AS cpa
  FROM totals
  JOIN job_postings USING (job_id)
  WHERE industry IS NOT NULL AND applies > 0 AND cost > 0
)
SELECT j.*, count(p.job_id) AS peer_count, sum(p.cost) / sum(p.applies) AS peer_cpa,
       avg((p.cpa < j.cpa)::INTEGER) AS cheaper_share
FROM jobs j
LEFT JOIN jobs p ON p.industry = j.industry AND p.job_id <> j.job_id
GROUP BY ALL
