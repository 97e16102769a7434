WITH counts AS (
  SELECT count(*) AS event_count,
         count(*) FILTER (ts IS NULL) AS null_ts,
         count(*) FILTER (publisher_id IS NULL) AS null_publisher_id,
         count(*) FILTER (publisher_name IS NULL) AS null_publisher_name,
         count(*) FILTER (publisher_traffic IS NULL) AS null_publisher_traffic,
         count(*) FILTER (publisher_quality IS NULL) AS null_publisher_quality,
         count(*) FILTER (bid IS NULL) AS null_bid,
         count(*) FILTER (job_id IS NULL) AS null_job_id,
         count(*) FILTER (campaign_id IS NULL) AS null_campaign_id,
         count(*) FILTER (industry IS NULL) AS null_industry,
         count(*) FILTER (location IS NULL) AS null_location,
         count(*) FILTER (impressions IS NULL) AS null_impressions,
         count(*) FILTER (clicks IS NULL) AS null_clicks,
         count(*) FILTER (apply_count IS NULL) AS null_apply_count,
         count(*) FILTER (cost IS NULL) AS null_cost,
         count(*) FILTER (quality_score IS NULL) AS null_quality_score,
         count(*) FILTER (device IS NULL) AS null_device,
         count(*) FILTER (hour IS NULL) AS null_hour,
         count(*) FILTER (day_of_week IS NULL) AS null_day_of_week,
         count(*) FILTER (impressions < 0 OR clicks < 0 OR apply_count < 0 OR cost < 0) AS negative_value,
         count(*) FILTER (clicks > impressions) AS clicks_over_impressions,
         count(*) FILTER (apply_count > clicks) AS applies_over_clicks,
         count(*) FILTER (cost <> clicks::BIGINT * bid) AS cost_mismatch,
         count(*) FILTER (quality_score < 0 OR quality_score > 100) AS score_range,
         count(*) FILTER (hour <> hour(ts)) AS hour_mismatch,
         count(*) FILTER (day_of_week <> isodow(ts)) AS weekday_mismatch,
         count(*) FILTER (device NOT IN ('mobile', 'desktop')) AS unknown_device,
         count(*) FILTER (publisher_traffic NOT IN ('LOW', 'MED', 'HIGH')
                          OR publisher_quality NOT IN ('LOW', 'MED', 'HIGH')) AS unknown_tier,
         count(*) FILTER (bid < bid_lo OR bid > bid_hi) AS bid_range
  FROM tracking
  LEFT JOIN (SELECT publisher_id, bid_lo, bid_hi FROM publishers) USING (publisher_id)
)
SELECT rule_name, violations, CASE WHEN event_count > 0 THEN violations / event_count ELSE 0 END AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (event_count)) INTO NAME rule_name VALUE violations)
