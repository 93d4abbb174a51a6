-- Per user who was in the experiment: their variants and all that they bought.
SELECT
    user_id,
    min(ab_test_group) AS variant,
    count(DISTINCT ab_test_group) AS variants,
    count(DISTINCT [segment_id]) FILTER (ab_test_group IS NOT NULL) AS segments,
    bool_or(event_type = 'purchase_made') AS converted,
    coalesce(sum(price_usd::DECIMAL(18, 6)) FILTER (event_type = 'purchase_made'), 0) AS spend
FROM stage_events
GROUP BY user_id
HAVING variants > 0
