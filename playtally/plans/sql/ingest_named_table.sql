SELECT
    loads.landing_date,
    event_type,
    count(*) AS row_count,
    min(event_date) AS earliest_date,
    max(event_date) AS latest_date,
    count(DISTINCT event_date) AS total_days
FROM (SELECT DISTINCT landing_date FROM landing_events) loads
JOIN dedup_first stored ON stored.landing_date <= loads.landing_date
GROUP BY 1, 2
