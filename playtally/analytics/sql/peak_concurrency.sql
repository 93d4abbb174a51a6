-- The number of open sessions can only peak at midnight or when a session opens.
WITH spans AS (
    SELECT session_id, min(event_timestamp) AS opened, max(event_timestamp) AS closed
    FROM stage_events
    GROUP BY session_id
),
open_at AS (
    SELECT moment, session_id, count(*) OVER (PARTITION BY moment) AS open_now
    FROM (SELECT opened AS moment FROM spans UNION SELECT date::TIMESTAMP FROM event_calendar)
    JOIN spans ON moment BETWEEN opened AND closed
)
SELECT
    moment::DATE AS date,
    count(DISTINCT session_id) AS open_sessions,
    max(open_now) AS peak_sessions,
    first(moment ORDER BY open_now DESC, moment) AS peak_time
FROM open_at
GROUP BY 1
