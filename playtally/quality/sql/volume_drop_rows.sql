SELECT
    wanted.date AS event_date,
    wanted.event_type,
    count(*) FILTER (e.event_date = wanted.date) AS event_count,
    count(*) FILTER (e.event_date < wanted.date) AS previous_count,
    1 - event_count / nullif(previous_count, 0) AS drop_ratio,
    CASE WHEN previous_count = 0 THEN 'skipped'
         WHEN 10 * event_count < 7 * previous_count THEN 'alert'
         ELSE 'pass' END AS status
FROM (
    SELECT date, unnest((SELECT list(DISTINCT event_type) FROM stage_events)) AS event_type
    FROM event_calendar
) AS wanted
LEFT JOIN stage_events e
    ON e.event_type = wanted.event_type AND e.event_date BETWEEN wanted.date - 1 AND wanted.date
GROUP BY 1, 2
