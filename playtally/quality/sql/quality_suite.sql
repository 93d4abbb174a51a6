SELECT *, violations = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS test_name, null_rows AS violations FROM check_not_null
    UNION ALL
    SELECT model, column_name, 'unique', count(value)
    FROM (
        VALUES ('stage_events', 'event_id'), ('session_facts', 'session_id'),
            ('level_funnel', 'level_number'), ('ab_test_results', 'ab_test_group'),
            ('user_dimension', 'user_id')
    ) AS declared (model, column_name)
    LEFT JOIN check_unique USING (model, column_name)
    GROUP BY 1, 2
    UNION ALL
    SELECT model, column_name, 'accepted_values', count(value)
    FROM (
        VALUES ('stage_events', 'event_type'), ('stage_events', 'segment_id'),
            ('stage_events', 'platform'), ('stage_events', 'ab_test_group'),
            ('experiment_assignments', 'ab_test_group'), ('ab_test_results', 'ab_test_group'),
            ('cohort_retention', 'days_since_install')
    ) AS declared (model, column_name)
    LEFT JOIN check_accepted_values USING (model, column_name)
    GROUP BY 1, 2
    UNION ALL
    SELECT 'stage_events', '', *
    FROM (
        SELECT 'check_purchase_prices', count(*) FROM check_purchase_prices
        UNION ALL SELECT 'check_currency_country', count(*) FROM check_currency_country
        UNION ALL SELECT 'check_ad_reward_balance', count(*) FROM check_ad_reward_balance
        UNION ALL SELECT 'check_session_length', count(*) FROM check_session_length
        UNION ALL SELECT 'check_first_purchase_flag', count(*) FROM check_first_purchase_flag
        UNION ALL SELECT 'check_session_before_install', count(*) FROM check_session_before_install
    )
)
