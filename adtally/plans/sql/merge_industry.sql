WITH marked AS (
  SELECT *, rank() OVER (PARTITION BY industry
                         ORDER BY coalesce(ts > TIMESTAMP '2024-02-12', false) DESC) = 1 AS is_last
  FROM tracking
  WHERE industry IS NOT NULL
)
SELECT industry, sum(clicks)::BIGINT AS clicks, sum(apply_count)::BIGINT AS applications,
       avg(quality_score) FILTER (is_last) AS quality
FROM marked
GROUP BY industry
