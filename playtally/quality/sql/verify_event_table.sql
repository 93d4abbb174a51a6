SELECT
    grouping(event_type) = 1 AS is_total,
    event_type,
    count(*) AS row_count,
    count(*) - count(event_date) AS undated_rows,
    min(event_date) AS earliest_date,
    max(event_date) AS latest_date,
    count(DISTINCT event_date) AS total_days
FROM game_events
GROUP BY ROLLUP (event_type)
