SELECT
    event_date AS date,
    count(DISTINCT user_id) AS paying_users,
    count(*) AS transaction_count,
    round(sum(price), 2)::DOUBLE AS total_revenue_usd,
    round((sum(price) / paying_users)::DECIMAL(30, 10), 4)::DOUBLE AS arppu,
    count(*) FILTER (only_one_that_day AND price > 0) AS new_payers,
    round((total_revenue_usd / any_value(audience))::DECIMAL(30, 10), 4)::DOUBLE AS arpu
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_date, user_id) = 1 AS only_one_that_day
    FROM staged_purchases
)
LEFT JOIN (
    SELECT event_date, count(DISTINCT (user_id, country_code)) AS audience
    FROM session_facts
    GROUP BY ALL
) USING (event_date)
GROUP BY event_date
