SELECT DISTINCT event_id, ts, hour(ts)::INTEGER AS hour, isodow(ts)::INTEGER AS day_of_week
FROM ad_reports
