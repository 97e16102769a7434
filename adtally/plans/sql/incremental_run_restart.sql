WITH after_first AS (
  SELECT *, 1 AS batch FROM tracking WHERE written_at <= TIMESTAMP '2024-02-12'
), after_second AS (
  SELECT * FROM after_first
  UNION ALL BY NAME
  SELECT *, 2 AS batch FROM tracking
  WHERE written_at <= TIMESTAMP '2024-02-19'
    AND (ts > (SELECT max(ts) FROM after_first) OR (SELECT max(ts) FROM after_first) IS NULL)
), after_third AS (
  SELECT * FROM after_second
  UNION ALL BY NAME
  SELECT *, 3 AS batch FROM tracking
  WHERE (ts > (SELECT max(ts) FROM after_second) OR (SELECT max(ts) FROM after_second) IS NULL)
), taken AS (
  SELECT * FROM after_third
  UNION ALL BY NAME
  SELECT *, 4 AS batch FROM tracking
  WHERE (ts > (SELECT max(ts) FROM after_third) OR (SELECT max(ts) FROM after_third) IS NULL)
)
SELECT run_no, count(event_id) AS raw_rows, coalesce(sum(clicks), 0)::BIGINT AS raw_clicks,
       coalesce(sum(clicks) FILTER (campaign_id IS NOT NULL), 0)::BIGINT AS campaign_clicks,
       coalesce(sum(clicks) FILTER (publisher_id IS NOT NULL), 0)::BIGINT AS publisher_clicks,
       coalesce(sum(clicks) FILTER (industry IS NOT NULL), 0)::BIGINT AS industry_clicks,
       coalesce(sum(clicks) FILTER (hour IS NOT NULL), 0)::BIGINT AS hour_clicks,
       coalesce(sum(clicks) FILTER (day_of_week IS NOT NULL), 0)::BIGINT AS weekday_clicks,
       max(ts) AS last_ts
FROM (VALUES (1), (2), (3), (4)) AS runs(run_no)
LEFT JOIN taken ON batch <= run_no
GROUP BY run_no
