WITH gaps AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY job_id ORDER BY ts) + INTERVAL 48 HOUR, true) AS takes_off
  FROM tracking
  WHERE ts IS NOT NULL AND job_id IS NOT NULL
), numbered AS (
  SELECT *, sum(takes_off::INTEGER) OVER (PARTITION BY job_id ORDER BY ts) AS flight FROM gaps
)
SELECT job_id, min(ts) AS flight_start, max(ts) AS flight_end,
       count(*) AS event_count,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(apply_count), 0)::BIGINT AS applies,
       coalesce(sum(cost), 0) AS cost
FROM numbered
GROUP BY job_id, flight
