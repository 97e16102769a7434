SELECT event_id, publisher_quality, quality_offset,
       CASE WHEN NOT isnan(quality_offset) THEN
         greatest(0, least(100, trunc(quality_offset
           + CASE publisher_quality WHEN 'LOW' THEN 30 WHEN 'MED' THEN 60 WHEN 'HIGH' THEN 85 ELSE 50 END)))
       END::INTEGER AS quality_score
FROM (SELECT DISTINCT * FROM ad_reports)
LEFT JOIN publishers USING (publisher_id)
