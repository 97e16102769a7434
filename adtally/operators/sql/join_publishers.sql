SELECT publisher_id, event_id, publisher_name, publisher_traffic, publisher_quality
FROM (SELECT DISTINCT * FROM ad_reports)
LEFT JOIN publishers USING (publisher_id)
