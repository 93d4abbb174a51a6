SELECT
    event_id, poll, event_type, event_timestamp, ingestion_timestamp, session_id, user_id,
    app_version, price_usd
FROM (
    SELECT *, 1 AS poll FROM game_events
    UNION ALL BY NAME
    SELECT *, if(landing_date < (SELECT max(landing_date) FROM landing_events), 2, 3) AS poll
    FROM dedup_first ANTI JOIN game_events USING (event_id)
)
