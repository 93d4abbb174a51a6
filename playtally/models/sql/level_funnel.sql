SELECT
    level_number,
    level_id,
    count(*) AS total_attempts,
    count(DISTINCT user_id) AS unique_players,
    round(avg(attempt_number)::DECIMAL(30, 9), 2)::DOUBLE AS avg_attempts_to_complete,
    round(avg(time_to_complete_seconds)::DECIMAL(30, 9), 2)::DOUBLE AS avg_time_seconds,
    round(avg(stars_earned)::DECIMAL(30, 9), 2)::DOUBLE AS avg_stars,
    count(*) FILTER (boosters_purchased_mid_level) AS mid_level_purchases,
    round((100 * mid_level_purchases / total_attempts)::DECIMAL(30, 10), 2)::DOUBLE
        AS booster_purchase_rate_pct
FROM stage_events
WHERE event_type = 'level_complete'
GROUP BY 1, 2
