WITH totals AS (
  SELECT job_id, coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost) FILTER (isfinite(cost)), 0) AS cost
  FROM tracking
  WHERE job_id IS NOT NULL
  GROUP BY job_id
)
SELECT job_id, cost, applies, row_number() OVER by_spend AS spend_rank,
       sum(cost) OVER by_spend / sum(cost) OVER () AS cumulative_cost_share,
       CASE WHEN sum(applies) OVER () > 0 THEN sum(applies) OVER by_spend / sum(applies) OVER ()
            ELSE 0 END AS cumulative_apply_share
FROM totals
WHERE cost > 0
WINDOW by_spend AS (ORDER BY cost DESC, job_id)
