SELECT
    landing_date,
    app_version,
    count(*) AS rows_read,
    count(*) FILTER (NOT is_valid) AS rows_invalid,
    count(*) FILTER (is_valid AND event_date < landing_date) AS rows_late,
    rows_invalid / rows_read AS invalid_share
FROM typed_landing_events
GROUP BY 1, 2
