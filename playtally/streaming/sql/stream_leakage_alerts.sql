SELECT
    user_id,
    count(*) AS variant_count,
    list(ab_test_group ORDER BY first_seen, ab_test_group)[1] AS first_variant,
    list(ab_test_group ORDER BY first_seen, ab_test_group)[2] AS second_variant,
    list(first_seen ORDER BY first_seen)[2] AS leaked_at
FROM (
    SELECT user_id, ab_test_group, min(event_timestamp) AS first_seen
    FROM stage_events
    WHERE ab_test_group IS NOT NULL
    GROUP BY 1, 2
)
GROUP BY user_id
HAVING variant_count > 1
