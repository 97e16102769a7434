SELECT campaign_id, count(*) AS raw_rows, count(DISTINCT event_id) AS raw_event_ids,
       sum(clicks)::BIGINT AS raw_clicks,
       (sum(impressions) FILTER (campaign_id IS NOT NULL))::BIGINT AS total_impressions,
       (sum(clicks) FILTER (campaign_id IS NOT NULL))::BIGINT AS total_clicks,
       (sum(apply_count) FILTER (campaign_id IS NOT NULL))::BIGINT AS total_applies
FROM tracking
GROUP BY campaign_id
