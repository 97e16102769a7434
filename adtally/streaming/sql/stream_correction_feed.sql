SELECT DISTINCT w.write_id, event_id,
       t.campaign_id AS old_campaign_id, w.campaign_id AS new_campaign_id,
       t.cost AS old_cost, w.cost AS new_cost,
       coalesce(w.clicks, 0)::BIGINT - coalesce(t.clicks, 0) AS click_change,
       coalesce(w.apply_count, 0)::BIGINT - coalesce(t.apply_count, 0) AS apply_change
FROM tracking_writes w
JOIN tracking t USING (event_id)
WHERE w.written_at BETWEEN t.written_at AND t.written_at + INTERVAL 7 DAY
