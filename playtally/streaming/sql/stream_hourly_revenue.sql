SELECT
    date_trunc('hour', event_timestamp) AS hour_start,
    count(*) FILTER (event_type = 'purchase_made') AS purchases,
    count(*) FILTER (event_type = 'ad_watched') AS impressions,
    coalesce(sum(price_usd) FILTER (event_type = 'purchase_made'), 0) AS purchase_revenue_usd,
    coalesce(sum(revenue_usd) FILTER (event_type = 'ad_watched'), 0) AS ad_revenue_usd
FROM stage_events
WHERE event_type IN ('purchase_made', 'ad_watched')
GROUP BY 1
