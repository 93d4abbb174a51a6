SELECT
    event_date,
    event_type,
    count(*) AS rows_before,
    count(*) FILTER (erased) AS rows_erased,
    count(*) FILTER (NOT erased) AS rows_after,
    count(DISTINCT user_id) FILTER (NOT erased) AS users_after,
    bool_or(erased) AS rewritten
FROM (
    SELECT *, coalesce(max(day) OVER () - max(day) OVER (PARTITION BY user_id) > 30, false) AS erased
    FROM (SELECT *, (event_timestamp AT TIME ZONE 'UTC')::DATE AS day FROM game_events)
)
GROUP BY 1, 2
