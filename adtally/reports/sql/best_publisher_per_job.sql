WITH placements AS (
  SELECT job_id, publisher_id, coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS cost
  FROM tracking
  WHERE job_id IS NOT NULL AND publisher_id IS NOT NULL
  GROUP BY job_id, publisher_id
), ranked AS (
  SELECT *, cost / applies AS cpa, count(*) OVER (PARTITION BY job_id) AS candidates,
         row_number() OVER (PARTITION BY job_id ORDER BY cost / applies, applies DESC, publisher_id) AS place
  FROM placements
  WHERE applies > 0 AND cost > 0
)
SELECT w.job_id, w.publisher_id, p.publisher_name, w.applies, w.cost, w.cpa,
       r.publisher_id AS runner_up_id, r.cpa AS runner_up_cpa, w.candidates
FROM ranked w
LEFT JOIN ranked r ON r.job_id = w.job_id AND r.place = 2
LEFT JOIN publishers p ON p.publisher_id = w.publisher_id
WHERE w.place = 1
