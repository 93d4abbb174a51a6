SELECT
    event_date AS date,
    ad_network,
    ad_format,
    count(*) AS impressions,
    count(DISTINCT user_id) AS viewers,
    count(*) FILTER (completed) / impressions AS completion_rate,
    coalesce(sum(revenue_usd), 0) AS revenue_usd,
    1000 * avg(coalesce(revenue_usd, 0)) AS ecpm_usd
FROM stage_events
WHERE event_type = 'ad_watched'
GROUP BY 1, 2, 3
