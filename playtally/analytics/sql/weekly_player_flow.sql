SELECT
    week_start,
    count(*) FILTER (active) AS active_users,
    count(*) FILTER (week_start = list_min(weeks)) AS new_users,
    count(*) FILTER (active AND was_active) AS retained_users,
    active_users - new_users - retained_users AS returned_users,
    count(*) FILTER (was_active AND NOT active) AS lost_users
FROM (
    SELECT
        *,
        list_contains(weeks, week_start) AS active,
        list_contains(weeks, week_start - 7) AS was_active
    FROM (SELECT DISTINCT date_trunc('week', date)::DATE AS week_start FROM event_calendar)
    JOIN (
        SELECT list(DISTINCT date_trunc('week', event_date)::DATE) AS weeks
        FROM stage_events
        GROUP BY user_id
    ) ON week_start >= list_min(weeks)
)
GROUP BY week_start
