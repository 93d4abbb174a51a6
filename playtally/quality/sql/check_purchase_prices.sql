SELECT transaction_id, price_local_currency, local_currency_code, discount_percentage
FROM staged_purchases
WHERE price_local_currency <= 0
