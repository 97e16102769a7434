WITH totals AS (
  SELECT industry, campaign_id,
         coalesce(sum(apply_count), 0)::BIGINT AS applies,
         coalesce(sum(cost), 0) AS cost
  FROM tracking
  WHERE industry IS NOT NULL AND campaign_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry ORDER BY applies DESC, campaign_id)::INTEGER AS place,
         sum(applies) OVER (PARTITION BY industry) AS industry_applies
  FROM totals
)
SELECT industry, place, campaign_id, applies, cost,
       CASE WHEN applies > 0 THEN cost / applies ELSE 0 END AS cpa,
       CASE WHEN industry_applies > 0 THEN applies / industry_applies ELSE 0 END AS apply_share
FROM ranked
WHERE place <= 10
