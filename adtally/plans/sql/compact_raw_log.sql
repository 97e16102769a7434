WITH appended AS (
  SELECT * EXCLUDE (written_at) FROM tracking
  UNION ALL BY NAME
  SELECT * EXCLUDE (write_id, written_at) FROM tracking_writes
), kept AS (
  SELECT *, count(*) AS copies FROM appended GROUP BY ALL
)
SELECT ts::DATE AS event_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT event_id) AS event_ids,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(cost), 0) AS cost
FROM kept
GROUP BY event_date
