SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid,
       job_id, campaign_id, industry, location, impressions, clicks, apply_count,
       (clicks::BIGINT * bid)::DOUBLE AS cost,
       CASE WHEN NOT isnan(quality_offset) THEN
         greatest(0, least(100, trunc(quality_offset
           + CASE publisher_quality WHEN 'LOW' THEN 30 WHEN 'MED' THEN 60 WHEN 'HIGH' THEN 85 ELSE 50 END)))
       END::INTEGER AS quality_score,
       device, hour(ts)::INTEGER AS hour, isodow(ts)::INTEGER AS day_of_week
FROM (SELECT DISTINCT * FROM ad_reports)
LEFT JOIN publishers USING (publisher_id)
LEFT JOIN job_postings USING (job_id)
