SELECT
    event_id,
    product_id,
    list_price_usd IS NOT NULL AS in_catalog,
    list_price_usd,
    round((list_price_usd * (1 - coalesce(discount_percentage, 0)))::DECIMAL(24, 8), 2)::DOUBLE
        AS net_price_usd,
    round((price_usd - net_price_usd)::DECIMAL(24, 6), 2)::DOUBLE AS paid_difference_usd
FROM staged_purchases
LEFT JOIN product_catalog USING (product_id)
