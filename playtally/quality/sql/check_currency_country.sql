SELECT transaction_id, country_code, local_currency_code
FROM staged_purchases p
WHERE NOT EXISTS (
    SELECT 1
    FROM country_currencies c
    WHERE coalesce(p.country_code, c.country_code) = c.country_code
      AND coalesce(p.local_currency_code, c.currency_code) = c.currency_code
)
