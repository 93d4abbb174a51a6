SELECT
    date,
    count(DISTINCT user_id) FILTER (event_date = date) AS dau,
    count(DISTINCT user_id) FILTER (event_date > date - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM event_calendar
LEFT JOIN stage_events ON event_date BETWEEN date - 29 AND date
GROUP BY date
