SELECT
    today.landing_date,
    today.total_bytes,
    coalesce(yesterday.total_bytes, 0) AS previous_bytes,
    round((1 - today.total_bytes / nullif(previous_bytes, 0))::DECIMAL(38, 12), 4)::DOUBLE
        AS drop_ratio,
    CASE WHEN previous_bytes = 0 THEN 'skipped'
         WHEN 10 * today.total_bytes < 7 * previous_bytes THEN 'alert'
         ELSE 'pass' END AS status
FROM landing_folder_sizes today
LEFT JOIN landing_folder_sizes yesterday ON yesterday.landing_date = today.landing_date - 1
