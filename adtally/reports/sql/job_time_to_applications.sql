WITH progress AS (
  SELECT *, row_number() OVER so_far AS events_needed, sum(apply_count) OVER so_far AS applies_so_far,
         coalesce(sum(cost) OVER so_far, 0) AS cost_needed
  FROM tracking
  WHERE job_id IS NOT NULL AND ts IS NOT NULL
  WINDOW so_far AS (PARTITION BY job_id ORDER BY ts, event_id)
), jobs AS (
  SELECT job_id, min(ts) AS first_ts, coalesce(sum(apply_count), 0)::BIGINT AS total_applies
  FROM progress
  GROUP BY job_id
), targets AS (
  SELECT job_id, ts AS reached_ts, events_needed, cost_needed
  FROM progress
  WHERE applies_so_far >= 50
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY events_needed) = 1
)
SELECT *, (epoch_us(reached_ts) - epoch_us(first_ts)) / 3600e6 AS hours_needed
FROM jobs
LEFT JOIN targets USING (job_id)
