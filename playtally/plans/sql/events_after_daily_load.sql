SELECT
    * REPLACE (
        event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
        ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp
    ),
    false AS inserted
FROM game_events
UNION ALL (
    SELECT DISTINCT ON (event_id) *
    FROM (
        SELECT * EXCLUDE (landing_date)
        FROM typed_landing_events
        ANTI JOIN game_events USING (event_id)
        WHERE is_valid AND landing_date = (SELECT max(landing_date) FROM landing_events)
    )
    ORDER BY event_id, ingestion_timestamp NULLS FIRST, COLUMNS(*) NULLS FIRST
)
