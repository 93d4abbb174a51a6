SELECT
    event_id,
    count(*) AS copies,
    any_value(contents) AS versions,
    min(landing_date) AS first_landing_date,
    max(landing_date) AS last_landing_date,
    event_id IN (SELECT event_id FROM game_events) AS already_stored
FROM landing_events
JOIN (
    SELECT event_id, count(*) AS contents
    FROM (SELECT DISTINCT * EXCLUDE (ingestion_timestamp, landing_date) FROM landing_events)
    GROUP BY 1
) USING (event_id)
GROUP BY event_id
HAVING copies > 1 OR event_id IN (SELECT event_id FROM game_events)
