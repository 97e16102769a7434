WITH weeks AS (
  SELECT publisher_id, date_trunc('week', ts)::DATE AS week_start,
         coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost), 0) AS cost
  FROM tracking
  WHERE publisher_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL
), league AS (
  SELECT *, rank() OVER (PARTITION BY week_start ORDER BY applies DESC)::INTEGER AS week_rank FROM weeks
)
SELECT w.*, p.applies AS previous_applies, p.week_rank AS previous_rank,
       CASE WHEN p.applies > 0 THEN (w.applies - p.applies) / p.applies END AS growth
FROM league w
LEFT JOIN league p ON p.publisher_id = w.publisher_id AND p.week_start = w.week_start - 7
