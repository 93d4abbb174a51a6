SELECT
    event_id,
    user_id,
    row_number() OVER history AS session_number,
    coalesce(event_date - lag(event_date) OVER history, 0)::INT AS days_since_last_session,
    if(install_date > event_date, 0, event_date - install_date)::INT AS days_since_install
FROM stage_events
WHERE event_type = 'session_start'
WINDOW history AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
