SELECT * EXCLUDE (credit), balance_before + credit AS expected_after
FROM (
    SELECT
        event_id, user_id, event_type,
        in_game_currency_before AS balance_before,
        in_game_currency_after AS reported_after,
        trunc(100 * price)::BIGINT AS credit
    FROM staged_purchases
    UNION ALL
    SELECT
        event_id, user_id, event_type, currency_before, currency_after,
        if(completed, reward_value, 0)
    FROM stage_events
    WHERE event_type = 'ad_watched'
)
WHERE expected_after IS NOT NULL AND expected_after IS DISTINCT FROM reported_after
