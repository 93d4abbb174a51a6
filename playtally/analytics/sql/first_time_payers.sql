SELECT
    event_date AS date,
    count(DISTINCT user_id) FILTER (event_date = first_purchase_day) AS first_time_payers,
    count(DISTINCT user_id) FILTER (event_date > first_purchase_day) AS returning_payers,
    coalesce(sum(spend) FILTER (event_date = first_purchase_day), 0) AS first_time_revenue_usd,
    coalesce(sum(spend) FILTER (event_date > first_purchase_day), 0) AS returning_revenue_usd,
    avg(event_date - first_day) FILTER (event_date = first_purchase_day) AS avg_days_to_convert
FROM (SELECT user_id, event_date, sum(price_usd) AS spend FROM staged_purchases GROUP BY ALL)
JOIN user_first_days USING (user_id)
GROUP BY 1
