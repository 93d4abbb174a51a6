SELECT DISTINCT ON (p.event_id)
    p.event_id,
    p.user_id,
    p.price_usd,
    ad.event_id AS ad_event_id,
    ad.ad_network,
    date_sub('second', ad.event_timestamp, p.event_timestamp) AS seconds_since_ad
FROM staged_purchases p
LEFT JOIN stage_events ad
    ON ad.user_id = p.user_id AND ad.event_type = 'ad_watched' AND ad.completed
    AND ad.event_timestamp BETWEEN p.event_timestamp - INTERVAL 1800 SECOND AND p.event_timestamp
ORDER BY p.event_id, ad.event_timestamp DESC, ad.event_id DESC
