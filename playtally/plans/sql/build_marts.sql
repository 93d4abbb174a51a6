SELECT 'stage_events' AS model, 'staging' AS layer, count(*) AS row_count FROM stage_events
UNION ALL SELECT 'session_facts', 'intermediate', count(*) FROM session_facts
UNION ALL SELECT 'experiment_assignments', 'intermediate', count(*) FROM experiment_assignments
UNION ALL SELECT 'daily_active_users', 'mart', count(*) FROM daily_active_users
UNION ALL SELECT 'cohort_retention', 'mart', count(*) FROM cohort_retention
UNION ALL SELECT 'daily_revenue', 'mart', count(*) FROM daily_revenue
UNION ALL SELECT 'level_funnel', 'mart', count(*) FROM level_funnel
UNION ALL SELECT 'ab_test_results', 'mart', count(*) FROM ab_test_results
UNION ALL SELECT 'user_dimension', 'mart', count(*) FROM user_dimension
