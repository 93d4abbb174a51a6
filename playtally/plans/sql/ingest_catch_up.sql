SELECT
    *,
    (sum(rows_added) OVER loads - rows_added)::BIGINT AS rows_before,
    (sum(rows_added) OVER loads)::BIGINT AS rows_after,
    row_number() OVER loads = 1 AS created_table
FROM ingest_audit
WINDOW loads AS (ORDER BY landing_date)
