WITH RECURSIVE holders AS (
    SELECT 'session' AS kind, session_id AS id, user_id FROM stage_events
    UNION
    SELECT 'receipt', transaction_id, user_id FROM staged_purchases
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM holders a JOIN holders b USING (kind, id)
),
reach AS (
    SELECT one AS user_id, other AS reached FROM links
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT
    reach.user_id,
    min(reached) AS group_id,
    count(DISTINCT reached) AS group_size,
    count(DISTINCT ab_test_group) > 1 AS mixed_variants
FROM reach
JOIN stage_events e ON e.user_id = reached
GROUP BY 1
