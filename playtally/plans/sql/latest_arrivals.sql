-- The staged events, marked by whether they came on the last day of arrival.
SELECT
    *,
    coalesce(ingestion_timestamp::DATE = max(ingestion_timestamp::DATE) OVER (), false) AS is_latest
FROM stage_events
