SELECT
    landing_date, event_id, event_type, event_timestamp, session_id, acquisition_campaign_id,
    boosters_used, score, product_name, price_usd, completed
FROM landing_events
