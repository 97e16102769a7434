WITH findings AS (
  SELECT 'publisher' AS dimension, e.publisher_id AS member_id, ts,
         unnest(CASE WHEN d.publisher_id IS NULL THEN ['unlisted'] ELSE [
           CASE WHEN e.publisher_name IS DISTINCT FROM d.publisher_name THEN 'publisher_name' END,
           CASE WHEN e.publisher_traffic IS DISTINCT FROM d.publisher_traffic THEN 'publisher_traffic' END,
           CASE WHEN e.publisher_quality IS DISTINCT FROM d.publisher_quality THEN 'publisher_quality' END
         ] END) AS attribute
  FROM tracking e LEFT JOIN publishers d ON d.publisher_id = e.publisher_id
  UNION ALL
  SELECT 'job' AS dimension, e.job_id AS member_id, ts,
         unnest(CASE WHEN d.job_id IS NULL THEN ['unlisted'] ELSE [
           CASE WHEN e.campaign_id IS DISTINCT FROM d.campaign_id THEN 'campaign_id' END,
           CASE WHEN e.industry IS DISTINCT FROM d.industry THEN 'industry' END,
           CASE WHEN e.location IS DISTINCT FROM d.location THEN 'location' END
         ] END) AS attribute
  FROM tracking e LEFT JOIN job_postings d ON d.job_id = e.job_id
)
SELECT dimension, member_id, attribute, count(*) AS event_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM findings
WHERE member_id IS NOT NULL AND attribute IS NOT NULL
GROUP BY ALL
