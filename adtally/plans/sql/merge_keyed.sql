WITH marked AS (
  SELECT *, rank() OVER (PARTITION BY job_id, publisher_id
                         ORDER BY coalesce(ts > TIMESTAMP '2024-02-12', false) DESC) = 1 AS is_last
  FROM tracking
  WHERE job_id IS NOT NULL AND publisher_id IS NOT NULL
)
SELECT job_id, publisher_id,
       sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks,
       sum(apply_count)::BIGINT AS applies,
       avg(bid) FILTER (is_last) AS avg_bid,
       avg(quality_score) FILTER (is_last) AS avg_quality,
       CASE WHEN NOT bool_and(is_last) THEN 'updated'
            WHEN max(ts) > TIMESTAMP '2024-02-12' THEN 'inserted'
            ELSE 'kept' END AS merge_action
FROM marked
GROUP BY job_id, publisher_id
