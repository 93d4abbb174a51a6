SELECT
    unnest(['none', 'first_copy', 'any_copy']) AS method,
    unnest([count(*), count(DISTINCT event_id), count(DISTINCT event_id)]) AS row_count
FROM (
    SELECT event_id FROM game_events
    UNION ALL
    SELECT event_id FROM typed_landing_events WHERE is_valid
)
