SELECT
    user_id, ab_test_group, segment_id,
    min(event_date) AS first_seen_in_experiment,
    count(DISTINCT ab_test_group) OVER (PARTITION BY user_id) > 1 AS has_leakage
FROM stage_events
WHERE ab_test_group IS NOT NULL
GROUP BY user_id, ab_test_group, segment_id
