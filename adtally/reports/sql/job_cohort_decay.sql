WITH events AS (
  SELECT *, date_trunc('week', ts)::DATE AS week,
         date_trunc('week', min(ts) OVER (PARTITION BY job_id))::DATE AS cohort_week
  FROM tracking
  WHERE job_id IS NOT NULL AND ts IS NOT NULL
), cohorts AS (
  SELECT cohort_week, count(DISTINCT job_id) AS cohort_jobs FROM events GROUP BY cohort_week
), ages AS (
  SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS age_weeks, count(DISTINCT job_id) AS active_jobs,
         coalesce(sum(clicks), 0)::BIGINT AS clicks,
         coalesce(sum(apply_count), 0)::BIGINT AS applies
  FROM events
  GROUP BY ALL
)
SELECT cohort_week, age_weeks, cohort_jobs, active_jobs, active_jobs / cohort_jobs AS active_share,
       clicks, applies, CASE WHEN clicks > 0 THEN applies / clicks ELSE 0 END AS apply_rate
FROM ages
JOIN cohorts USING (cohort_week)
