SELECT
    landing_date, event_id, user_id, session_id, event_type, event_timestamp,
    concat_ws(
        ',',
        CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
        CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
        CASE WHEN session_id IS NULL THEN 'missing_session_id' END,
        CASE WHEN event_timestamp IS NULL THEN 'missing_event_timestamp'
             WHEN event_timestamp < '0001' OR event_timestamp IS DISTINCT FROM
                 strftime(try_cast(event_timestamp AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ')
             THEN 'bad_event_timestamp' END,
        CASE WHEN coalesce(event_type, '') NOT IN
                 ('session_start', 'level_complete', 'purchase_made', 'powerup_used', 'ad_watched')
             THEN 'bad_event_type' END
    ) AS reasons
FROM landing_events
WHERE reasons <> ''
