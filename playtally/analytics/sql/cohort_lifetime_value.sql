SELECT
    date_trunc('week', first_day)::DATE AS cohort_week,
    horizon_days,
    count(DISTINCT user_id) AS users,
    coalesce(sum(price_usd) FILTER (event_type = 'purchase_made'), 0) AS purchase_revenue_usd,
    coalesce(sum(revenue_usd) FILTER (event_type = 'ad_watched'), 0) AS ad_revenue_usd,
    (purchase_revenue_usd + ad_revenue_usd) / users AS value_per_user
FROM (SELECT *, unnest([0, 1, 7, 14, 30]) AS horizon_days FROM user_first_days)
JOIN stage_events USING (user_id)
WHERE first_day + horizon_days BETWEEN event_date AND (SELECT max(date) FROM event_calendar)
GROUP BY 1, 2
