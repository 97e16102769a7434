SELECT grouping(industry) = 1 AS all_industries, grouping(location) = 1 AS all_locations,
       grouping(device) = 1 AS all_devices, industry, location, device,
       count(*) AS event_count, count(DISTINCT job_id) AS job_count,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(apply_count), 0)::BIGINT AS applies,
       coalesce(sum(cost), 0) AS cost
FROM tracking
GROUP BY CUBE (industry, location, device)
