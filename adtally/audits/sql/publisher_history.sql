WITH marked AS (
  SELECT *, publisher_name IS DISTINCT FROM lag(publisher_name) OVER in_order
            OR publisher_quality IS DISTINCT FROM lag(publisher_quality) OVER in_order AS changed
  FROM tracking
  WHERE publisher_id IS NOT NULL AND ts IS NOT NULL
    AND publisher_name IS NOT NULL AND publisher_quality IS NOT NULL
  WINDOW in_order AS (PARTITION BY publisher_id ORDER BY ts, event_id)
), numbered AS (
  SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY publisher_id ORDER BY ts, event_id))::BIGINT AS version_no
  FROM marked
)
SELECT publisher_id, version_no, publisher_name, publisher_quality, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY publisher_id ORDER BY version_no) AS valid_to,
       count(*) AS event_count
FROM numbered
GROUP BY publisher_id, version_no, publisher_name, publisher_quality
