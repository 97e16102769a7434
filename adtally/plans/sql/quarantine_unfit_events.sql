WITH cells AS (
  SELECT event_id, unnest([
    {'column_name': 'campaign_id', 'content': campaign_id::VARCHAR, 'is_key': true, 'width': NULL},
    {'column_name': 'publisher_id', 'content': publisher_id::VARCHAR, 'is_key': true, 'width': NULL},
    {'column_name': 'industry', 'content': industry, 'is_key': true, 'width': 100},
    {'column_name': 'hour', 'content': hour::VARCHAR, 'is_key': true, 'width': NULL},
    {'column_name': 'day_of_week', 'content': day_of_week::VARCHAR, 'is_key': true, 'width': NULL},
    {'column_name': 'publisher_name', 'content': publisher_name, 'is_key': false, 'width': 200},
    {'column_name': 'publisher_traffic', 'content': publisher_traffic, 'is_key': false, 'width': 100},
    {'column_name': 'publisher_quality', 'content': publisher_quality, 'is_key': false, 'width': 100},
    {'column_name': 'location', 'content': location, 'is_key': false, 'width': 100},
    {'column_name': 'device', 'content': device, 'is_key': false, 'width': 50}
  ], recursive := true)
  FROM tracking
)
SELECT event_id, column_name,
       CASE WHEN content IS NULL THEN 'null_key' ELSE 'too_long' END AS problem,
       length(content)::INTEGER AS text_length
FROM cells
WHERE (is_key AND content IS NULL) OR length(content) > width
