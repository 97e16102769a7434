WITH versions AS (
  SELECT campaign_id, NULL::DATE AS day, total_impressions, total_clicks, total_applies,
         avg_ctr, avg_cpc, avg_cpa, avg_roi
  FROM campaign_state
  UNION ALL
  SELECT campaign_id, written_at::DATE, sum(impressions), sum(clicks), sum(apply_count),
         avg(if(impressions > 0, clicks / impressions, 0)), avg(if(clicks > 0, cost / clicks, 0)),
         avg(if(apply_count > 0, cost / apply_count, 0)), avg(if(cost > 0, apply_count / cost, 0))
  FROM tracking
  WHERE campaign_id IS NOT NULL
  GROUP BY ALL
)
SELECT campaign_id,
       (sum(total_impressions) OVER campaign)::BIGINT AS total_impressions,
       (sum(total_clicks) OVER campaign)::BIGINT AS total_clicks,
       (sum(total_applies) OVER campaign)::BIGINT AS total_applies,
       avg_ctr, avg_cpc, avg_cpa, avg_roi, count(day) OVER campaign AS incoming_rows
FROM versions
WINDOW campaign AS (PARTITION BY campaign_id)
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY day DESC NULLS LAST) = 1
