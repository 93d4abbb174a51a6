SELECT *, price_usd::DECIMAL(18, 6) AS price
FROM stage_events
WHERE event_type = 'purchase_made'
