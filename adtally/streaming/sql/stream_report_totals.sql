WITH events AS (
  SELECT DISTINCT *, (clicks::BIGINT * bid)::DOUBLE AS cost FROM ad_reports
)
SELECT industry, publisher_quality,
       count(*) AS event_count,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(apply_count), 0)::BIGINT AS applies,
       coalesce(sum(cost), 0) AS cost
FROM events
LEFT JOIN publishers USING (publisher_id)
LEFT JOIN job_postings USING (job_id)
GROUP BY industry, publisher_quality
