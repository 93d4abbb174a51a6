SELECT * REPLACE (
    event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
    ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp,
    (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
    CASE WHEN regexp_full_match(install_date, '\d{4}-\d\d-\d\d') AND install_date >= '0001'
         THEN try_cast(install_date AS DATE) END AS install_date
)
FROM game_events
WHERE COLUMNS(['event_id', 'user_id', 'session_id', 'event_timestamp']) IS NOT NULL
