SELECT
    event_id, user_id, transaction_id, event_timestamp, p.is_first_purchase,
    rebuilt.lifetime_purchase_count::INT AS purchase_rank,
    total_purchases,
    first_purchase_flag_count,
    if(first_purchase_flag_count > 1, 'multiple_first_purchase_flags', 'first_purchase_not_flagged')
        AS violation_type
FROM staged_purchases p
JOIN purchase_sequence rebuilt USING (event_id, user_id)
JOIN (
    SELECT
        user_id,
        count(*) AS total_purchases,
        count(*) FILTER (is_first_purchase) AS first_purchase_flag_count
    FROM staged_purchases
    GROUP BY ALL
) USING (user_id)
WHERE first_purchase_flag_count > 1 OR (rebuilt.is_first_purchase AND NOT p.is_first_purchase)
