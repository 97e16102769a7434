WITH sorted AS (
  SELECT publisher_id, count(*) AS n, list_sort(list(cost / apply_count)) AS cpas
  FROM tracking
  WHERE publisher_id IS NOT NULL AND apply_count > 0 AND isfinite(cost) AND cost >= 0
  GROUP BY publisher_id
)
SELECT publisher_id, n AS event_count,
       cpas[(25 * n + 99) // 100] AS cpa_p25,
       cpas[(50 * n + 99) // 100] AS cpa_p50,
       cpas[(75 * n + 99) // 100] AS cpa_p75,
       cpas[(99 * n + 99) // 100] AS cpa_p99,
       cpas[n] AS cpa_max
FROM sorted
