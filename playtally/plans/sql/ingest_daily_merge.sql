SELECT
    event_id, event_type, event_timestamp, ingestion_timestamp, event_date, session_id, user_id,
    country_code, app_version, time_to_complete_seconds, score, price_usd, inserted
FROM events_after_daily_load
