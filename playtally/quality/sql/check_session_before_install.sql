SELECT *, install_date - session_date AS days_before_install
FROM (
    SELECT
        session_id,
        user_id,
        (SELECT min(e.event_date) FROM stage_events e WHERE e.session_id = pair.session_id)
            AS session_date,
        (
            SELECT min(e.install_date)
            FROM stage_events e
            WHERE e.user_id = pair.user_id AND e.event_type = 'session_start'
        ) AS install_date
    FROM (SELECT DISTINCT session_id, user_id FROM stage_events) AS pair
)
WHERE days_before_install > 0
