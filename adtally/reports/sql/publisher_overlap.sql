WITH placements AS (
  SELECT job_id, publisher_id, count(*) OVER (PARTITION BY publisher_id) AS jobs,
         coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost), 0) AS cost
  FROM tracking
  WHERE job_id IS NOT NULL AND publisher_id IS NOT NULL
  GROUP BY job_id, publisher_id
)
SELECT a.publisher_id AS publisher_a, b.publisher_id AS publisher_b, count(*) AS shared_jobs,
       count(*) / (max(a.jobs) + max(b.jobs) - count(*)) AS jaccard,
       sum(a.applies)::BIGINT AS applies_a, sum(a.cost) AS cost_a,
       sum(b.applies)::BIGINT AS applies_b, sum(b.cost) AS cost_b
FROM placements a
JOIN placements b ON a.job_id = b.job_id AND a.publisher_id < b.publisher_id
GROUP BY publisher_a, publisher_b
