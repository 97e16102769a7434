WITH RECURSIVE memberships AS (
  SELECT job_id, campaign_id FROM tracking WHERE campaign_id IS NOT NULL
  UNION
  SELECT job_id, campaign_id FROM job_postings WHERE campaign_id IS NOT NULL
), links AS (
  SELECT DISTINCT a.campaign_id AS one, b.campaign_id AS other FROM memberships a JOIN memberships b USING (job_id)
), reach(campaign_id, relative_id) AS (
  SELECT campaign_id, campaign_id FROM memberships
  UNION
  SELECT campaign_id, other FROM reach JOIN links ON one = relative_id
), members AS (
  SELECT campaign_id, min(relative_id) AS family_id FROM reach GROUP BY campaign_id
), families AS (
  SELECT family_id, count(DISTINCT campaign_id) AS family_size,
         coalesce(sum(apply_count), 0)::BIGINT AS family_applies,
         coalesce(sum(cost), 0) AS family_cost
  FROM members
  LEFT JOIN tracking USING (campaign_id)
  GROUP BY family_id
)
SELECT campaign_id, family_id, family_size, family_applies, family_cost
FROM members
JOIN families USING (family_id)
