SELECT
    user_id,
    min(event_timestamp) AS visit_start,
    max(event_timestamp) AS visit_end,
    count(*) AS event_count,
    count(DISTINCT session_id) AS session_ids
FROM (
    SELECT
        *,
        sum(if(pause > INTERVAL 1800 SECOND, 1, 0))
            OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM (
        SELECT
            user_id, session_id, event_timestamp,
            event_timestamp
                - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
        FROM stage_events
    )
)
GROUP BY user_id, visit
