SELECT DISTINCT ON (event_id) *
FROM (SELECT * EXCLUDE (is_valid) FROM typed_landing_events WHERE is_valid)
ORDER BY event_id, landing_date, ingestion_timestamp NULLS FIRST, COLUMNS(*) NULLS FIRST
