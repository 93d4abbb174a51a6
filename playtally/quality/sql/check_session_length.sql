SELECT
    session_id,
    user_id,
    min(session_start_time) AS session_start,
    max(session_end_time) AS session_end,
    date_sub('second', session_start, session_end) AS duration_seconds,
    round((duration_seconds / 3600)::DECIMAL(30, 9), 2)::DOUBLE AS duration_hours,
    sum(total_events)::BIGINT AS total_events
FROM session_facts
GROUP BY 1, 2
HAVING duration_seconds > 86400
