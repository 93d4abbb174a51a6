SELECT DISTINCT ON (event_id) event_id, event_type, event_timestamp, session_id, user_id
FROM (
    SELECT
        event_id,
        lower(trim(event_type, ' ')) AS event_type,
        if(
            regexp_full_match(
                event_timestamp, '[1-9]\d{3}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)'
            ),
            try_cast(event_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
            NULL
        ) AS event_timestamp,
        if(
            strftime(try_cast(ingestion_timestamp AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ')
                = ingestion_timestamp,
            ingestion_timestamp,
            NULL
        ) AS arrival,
        session_id,
        user_id,
        landing_date
    FROM landing_events
    ANTI JOIN (SELECT event_id FROM typed_landing_events WHERE is_valid) USING (event_id)
)
WHERE COLUMNS(['event_id', 'user_id', 'session_id', 'event_timestamp']) IS NOT NULL
  AND event_type IN
      ('session_start', 'level_complete', 'purchase_made', 'powerup_used', 'ad_watched')
ORDER BY
    event_id, landing_date, arrival NULLS FIRST, event_type, event_timestamp, session_id, user_id
