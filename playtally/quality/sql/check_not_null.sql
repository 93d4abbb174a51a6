SELECT model, column_name, row_count, row_count - filled AS null_rows
FROM (
    SELECT 'stage_events' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT event_id, event_type, user_id, session_id, event_timestamp, segment_id,
        ab_test_group, country_code FROM stage_events)
    UNION ALL BY NAME
    SELECT 'session_facts' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT session_id, user_id, event_date, session_duration_seconds FROM session_facts)
    UNION ALL BY NAME
    SELECT 'experiment_assignments' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT user_id, ab_test_group, has_leakage FROM experiment_assignments)
    UNION ALL BY NAME
    SELECT 'daily_active_users' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT date, country_code, dau FROM daily_active_users)
    UNION ALL BY NAME
    SELECT 'cohort_retention' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT cohort_week, days_since_install, retention_rate_pct FROM cohort_retention)
    UNION ALL BY NAME
    SELECT 'daily_revenue' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT date, total_revenue_usd FROM daily_revenue)
    UNION ALL BY NAME
    SELECT 'level_funnel' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT level_number FROM level_funnel)
    UNION ALL BY NAME
    SELECT 'ab_test_results' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT ab_test_group FROM ab_test_results)
    UNION ALL BY NAME
    SELECT 'user_dimension' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT user_id FROM user_dimension)
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (model, row_count))))
