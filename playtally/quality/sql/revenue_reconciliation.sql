WITH purchases AS (
    SELECT
        event_date AS purchase_day,
        min(event_date) OVER (
            PARTITION BY
                session_id, user_id, segment_id, ab_test_group, country_code, platform, device_type
        ) AS session_day,
        price_usd::DECIMAL(18, 6) AS price
    FROM stage_events
    QUALIFY event_type = 'purchase_made' AND price IS NOT NULL
)
SELECT
    date,
    sum(if(purchase_day = date, price, 0))::DOUBLE AS by_purchase_day_usd,
    sum(if(session_day < date, price, 0))::DOUBLE AS from_earlier_sessions_usd,
    sum(if(purchase_day > date, price, 0))::DOUBLE AS on_later_days_usd,
    sum(if(session_day = date, price, 0))::DOUBLE AS by_session_day_usd
FROM (SELECT *, unnest(list_distinct([purchase_day, session_day])) AS date FROM purchases)
GROUP BY date
