SELECT
    event_id,
    coalesce(c.currency_code, 'USD') AS currency_code,
    coalesce(c.fx_rate, 1) AS fx_rate,
    round(price * coalesce(c.fx_rate, 1)::DECIMAL(20, 6), 2)::DOUBLE AS local_price,
    CASE WHEN local_currency_code = coalesce(c.currency_code, 'USD')
         THEN round((price_local_currency - local_price)::DECIMAL(24, 6), 2)::DOUBLE
    END AS reported_difference
FROM staged_purchases
LEFT JOIN country_currencies c USING (country_code)
