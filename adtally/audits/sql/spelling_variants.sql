WITH spellings AS (
  SELECT column_name, spelling, count(*) AS event_count,
         regexp_replace(spelling, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed
  FROM (UNPIVOT tracking ON publisher_name, industry, location, device INTO NAME column_name VALUE spelling)
  GROUP BY ALL
)
SELECT column_name, spelling, first_value(spelling) OVER alike AS usual_spelling, event_count
FROM spellings
WINDOW alike AS (PARTITION BY column_name, nfc_normalize(replace(lower(trimmed), 'ß', 'ss'))
                 ORDER BY event_count DESC, spelling DESC)
QUALIFY spelling <> usual_spelling
