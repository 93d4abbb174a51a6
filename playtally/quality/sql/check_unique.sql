SELECT model, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'stage_events', 'event_id', event_id FROM stage_events
    UNION ALL SELECT 'session_facts', 'session_id', session_id FROM session_facts
    UNION ALL SELECT 'level_funnel', 'level_number', level_number::VARCHAR FROM level_funnel
    UNION ALL SELECT 'ab_test_results', 'ab_test_group', ab_test_group FROM ab_test_results
    UNION ALL SELECT 'user_dimension', 'user_id', user_id FROM user_dimension
) AS tested (model, column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
