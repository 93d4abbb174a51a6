SELECT
    landing_date,
    f.file_count IS NOT NULL AS ready,
    coalesce(f.file_count, 0) AS file_count,
    coalesce(f.empty_files, 0) AS empty_files,
    coalesce(f.total_bytes, 0) AS total_bytes,
    last_modified
FROM (
    SELECT unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE
    FROM landing_folder_sizes
) AS calendar (landing_date)
LEFT JOIN landing_folder_sizes f USING (landing_date)
