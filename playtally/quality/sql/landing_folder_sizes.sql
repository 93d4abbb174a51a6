SELECT
    try_cast(regexp_extract(object_key, '^events/date=(\d{4}-\d\d-\d\d)/', 1) AS DATE)
        AS landing_date,
    count(*) AS file_count,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    max(last_modified) AT TIME ZONE 'UTC' AS last_modified
FROM landing_objects
WHERE landing_date >= DATE '0001-01-01'
GROUP BY 1
