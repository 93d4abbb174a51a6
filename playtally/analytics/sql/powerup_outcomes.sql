SELECT
    powerup_id,
    powerup_source,
    count(*) AS uses,
    count(DISTINCT user_id) AS users,
    coalesce(sum(powerup_cost_coins), 0)::BIGINT AS coins_spent,
    count(*) FILTER (outcome_after_use = 'level_complete') AS wins,
    count(*) FILTER (outcome_after_use = 'level_fail') AS fails,
    wins / nullif(wins + fails, 0) AS win_rate
FROM stage_events
WHERE event_type = 'powerup_used'
GROUP BY 1, 2
