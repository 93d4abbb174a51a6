SELECT
    event_id,
    user_id,
    row_number() OVER history AS lifetime_purchase_count,
    row_number() OVER history = 1 AS is_first_purchase,
    round(sum(coalesce(price, 0)) OVER history, 2)::DOUBLE AS lifetime_spend_usd
FROM staged_purchases
WINDOW history AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
