SELECT DISTINCT ON (event_id) * EXCLUDE (landing_date)
FROM (
    SELECT
        event_id, event_type, event_timestamp, ingestion_timestamp, event_date, session_id, user_id,
        country_code, app_version, landing_date
    FROM typed_landing_events
    ANTI JOIN game_events USING (event_id)
    WHERE is_valid
)
ORDER BY event_id, landing_date, ingestion_timestamp NULLS FIRST, COLUMNS(*) NULLS FIRST
