WITH steps AS (
    SELECT session_id, user_id, event_type, event_timestamp AS time FROM stage_events
)
SELECT
    start.time::DATE AS date,
    count(*) AS started,
    count(level.time) AS completed_level,
    count(ad.time) AS watched_ad,
    count(purchase.time) AS purchased
FROM (
    SELECT session_id, user_id, min(time) AS time
    FROM steps
    WHERE event_type = 'session_start'
    GROUP BY ALL
) AS start
ASOF LEFT JOIN (FROM steps WHERE event_type = 'level_complete') AS level
    ON level.session_id = start.session_id AND level.user_id = start.user_id
    AND level.time >= start.time
ASOF LEFT JOIN (FROM steps WHERE event_type = 'ad_watched') AS ad
    ON ad.session_id = start.session_id AND ad.user_id = start.user_id
    AND ad.time >= level.time
ASOF LEFT JOIN (FROM steps WHERE event_type = 'purchase_made') AS purchase
    ON purchase.session_id = start.session_id AND purchase.user_id = start.user_id
    AND purchase.time >= ad.time
GROUP BY 1
