SELECT model, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'stage_events', 'event_type', event_type FROM stage_events
    WHERE event_type NOT IN
        ('session_start', 'level_complete', 'purchase_made', 'powerup_used', 'ad_watched')
    UNION ALL
    SELECT 'stage_events', 'segment_id', segment_id FROM stage_events
    WHERE segment_id NOT IN ('casual', 'mid-core', 'whale', 'churned')
    UNION ALL
    SELECT 'stage_events', 'platform', platform FROM stage_events
    WHERE platform NOT IN ('iOS', 'Android', 'web')
    UNION ALL
    SELECT 'stage_events', 'ab_test_group', ab_test_group FROM stage_events
    WHERE ab_test_group NOT IN ('control', 'treatment')
    UNION ALL
    SELECT 'experiment_assignments', 'ab_test_group', ab_test_group FROM experiment_assignments
    WHERE ab_test_group NOT IN ('control', 'treatment')
    UNION ALL
    SELECT 'ab_test_results', 'ab_test_group', ab_test_group FROM ab_test_results
    WHERE ab_test_group NOT IN ('control', 'treatment')
    UNION ALL
    SELECT 'cohort_retention', 'days_since_install', days_since_install::VARCHAR
    FROM cohort_retention
    WHERE days_since_install NOT IN (0, 1, 7, 14, 30)
) AS unaccepted (model, column_name, value)
GROUP BY ALL
