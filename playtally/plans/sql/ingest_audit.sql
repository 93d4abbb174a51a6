SELECT
    landing_date,
    count(*) AS rows_read,
    count(*) FILTER (is_valid) AS rows_valid,
    rows_read - rows_valid AS rows_dropped,
    rows_valid - count(DISTINCT event_id) FILTER (is_valid) AS duplicates_removed,
    count(DISTINCT event_id) FILTER (is_valid AND landing_date = first_valid_on) AS rows_added
FROM (
    SELECT *, min(if(is_valid, landing_date, NULL)) OVER (PARTITION BY event_id) AS first_valid_on
    FROM typed_landing_events
)
GROUP BY landing_date
