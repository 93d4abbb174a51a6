SELECT
    event_id, event_type, event_timestamp, ingestion_timestamp, event_date, session_id, user_id,
    country_code, app_version
FROM dedup_first
