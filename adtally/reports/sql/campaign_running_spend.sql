SELECT event_id, campaign_id, ts, row_number() OVER so_far AS event_no,
       coalesce(sum(cost) OVER so_far, 0) AS running_cost,
       coalesce(sum(apply_count) OVER so_far, 0)::BIGINT AS running_applies,
       CASE WHEN running_applies > 0 THEN running_cost / running_applies ELSE 0 END AS running_cpa
FROM tracking
WHERE campaign_id IS NOT NULL AND ts IS NOT NULL
WINDOW so_far AS (PARTITION BY campaign_id ORDER BY ts, event_id)
