WITH early_writes AS (
  SELECT * FROM tracking_writes WHERE written_at <= TIMESTAMP '2024-02-29'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, write_id DESC) = 1
), standing AS (
  SELECT * FROM tracking_writes
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, write_id DESC) = 1
), early_versions AS (
  SELECT * FROM tracking WHERE event_id NOT IN (SELECT event_id FROM early_writes)
  UNION ALL BY NAME
  SELECT * EXCLUDE (write_id) FROM early_writes
), current_versions AS (
  SELECT * FROM tracking WHERE event_id NOT IN (SELECT event_id FROM standing)
  UNION ALL BY NAME
  SELECT * EXCLUDE (write_id) FROM standing
), after_first AS (
  SELECT *, 1 AS batch FROM tracking
), after_second AS (
  SELECT * FROM after_first
  UNION ALL BY NAME
  SELECT *, 2 AS batch FROM early_versions
  WHERE (ts > (SELECT max(ts) FROM after_first) OR (SELECT max(ts) FROM after_first) IS NULL)
), taken AS (
  SELECT * FROM after_second
  UNION ALL BY NAME
  SELECT *, 3 AS batch FROM current_versions
  WHERE (ts > (SELECT max(ts) FROM after_second) OR (SELECT max(ts) FROM after_second) IS NULL)
)
SELECT batch AS run_no, event_id, ts, campaign_id, impressions, clicks, apply_count, cost,
       CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
       CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
       CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
FROM taken
