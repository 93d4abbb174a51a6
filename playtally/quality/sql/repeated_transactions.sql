SELECT
    transaction_id,
    count(*) AS event_count,
    count(DISTINCT user_id) AS users,
    arg_min(event_id, nth) AS first_event_id,
    arg_min(user_id, nth) AS first_user_id,
    coalesce(sum(price) FILTER (nth > 1), 0)::DOUBLE AS overcounted_usd
FROM (
    SELECT
        *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp, event_id) AS nth
    FROM staged_purchases
    WHERE transaction_id IS NOT NULL
)
GROUP BY 1
HAVING event_count > 1
