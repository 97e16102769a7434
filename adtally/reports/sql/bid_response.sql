WITH events AS (
  SELECT publisher_id, bid, clicks / impressions AS ctr
  FROM tracking
  WHERE publisher_id IS NOT NULL AND bid > 0 AND impressions > 0 AND clicks BETWEEN 0 AND impressions
)
SELECT publisher_id, count(*) AS event_count, avg(bid) AS avg_bid, avg(ctr) AS avg_ctr,
       CASE WHEN count(DISTINCT bid) < 2 THEN NULL
            WHEN count(DISTINCT ctr) < 2 THEN 0
            ELSE regr_slope(ctr, bid) END AS slope,
       avg_ctr - slope * avg_bid AS intercept,
       CASE WHEN count(DISTINCT bid) > 1 AND count(DISTINCT ctr) > 1 THEN corr(ctr, bid) END AS correlation
FROM events
GROUP BY publisher_id
