SELECT DISTINCT event_id, clicks, bid, (clicks::BIGINT * bid)::DOUBLE AS cost
FROM ad_reports
