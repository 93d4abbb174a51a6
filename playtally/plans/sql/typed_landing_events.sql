WITH converted AS (
    SELECT * REPLACE (
        if(
            strftime(try_cast(event_timestamp AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ')
                = event_timestamp AND event_timestamp >= '0001',
            try_cast(event_timestamp AS TIMESTAMP),
            NULL
        ) AS event_timestamp,
        if(
            strftime(try_cast(ingestion_timestamp AS TIMESTAMP), '%Y-%m-%dT%H:%M:%SZ')
                = ingestion_timestamp AND ingestion_timestamp >= '0001',
            try_cast(ingestion_timestamp AS TIMESTAMP),
            NULL
        ) AS ingestion_timestamp,
        try_cast(trunc(session_number) AS INT) AS session_number,
        try_cast(trunc(days_since_install) AS INT) AS days_since_install,
        try_cast(trunc(days_since_last_session) AS INT) AS days_since_last_session,
        try_cast(trunc(player_level) AS INT) AS player_level,
        try_cast(trunc(in_game_currency_balance) AS INT) AS in_game_currency_balance,
        try_cast(trunc(level_number) AS INT) AS level_number,
        try_cast(trunc(attempt_number) AS INT) AS attempt_number,
        try_cast(trunc(time_to_complete_seconds) AS INT) AS time_to_complete_seconds,
        try_cast(trunc(score) AS INT) AS score,
        try_cast(trunc(stars_earned) AS INT) AS stars_earned,
        try_cast(trunc(coins_earned) AS INT) AS coins_earned,
        try_cast(trunc(xp_earned) AS INT) AS xp_earned,
        try_cast(trunc(player_level_before) AS INT) AS player_level_before,
        try_cast(trunc(player_level_after) AS INT) AS player_level_after,
        try_cast(trunc(in_game_currency_before) AS INT) AS in_game_currency_before,
        try_cast(trunc(in_game_currency_after) AS INT) AS in_game_currency_after,
        try_cast(trunc(lifetime_purchase_count) AS INT) AS lifetime_purchase_count,
        try_cast(trunc(powerup_cost_coins) AS INT) AS powerup_cost_coins,
        try_cast(trunc(level_attempt_number) AS INT) AS level_attempt_number,
        try_cast(trunc(used_at_seconds) AS INT) AS used_at_seconds,
        try_cast(trunc(inventory_before) AS INT) AS inventory_before,
        try_cast(trunc(inventory_after) AS INT) AS inventory_after,
        try_cast(trunc(ad_duration_seconds) AS INT) AS ad_duration_seconds,
        try_cast(trunc(watch_duration_seconds) AS INT) AS watch_duration_seconds,
        try_cast(trunc(reward_value) AS INT) AS reward_value,
        try_cast(trunc(currency_before) AS INT) AS currency_before,
        try_cast(trunc(currency_after) AS INT) AS currency_after
    )
    FROM landing_events
)
SELECT
    event_id, event_type, event_timestamp, ingestion_timestamp,
    event_timestamp::DATE AS event_date,
    * EXCLUDE (event_id, event_type, event_timestamp, ingestion_timestamp),
    coalesce(
        event_id || user_id || session_id || event_timestamp IS NOT NULL AND event_type IN
            ('session_start', 'level_complete', 'purchase_made', 'powerup_used', 'ad_watched'),
        false
    ) AS is_valid
FROM converted
