SELECT
    event_date,
    count(*) AS event_count,
    count(*) FILTER (delay IS NULL) AS unstamped,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
    count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
    count(*) FILTER (delay > 86400) AS later,
    max(delay) AS max_lag_seconds
FROM (SELECT *, date_sub('second', event_timestamp, ingestion_timestamp) AS delay FROM stage_events)
GROUP BY 1
