SELECT
    country_code,
    row_number() OVER (PARTITION BY country_code ORDER BY spend DESC, user_id)::INT AS spend_rank,
    user_id,
    purchases,
    spend::DOUBLE AS spend_usd,
    spend / sum(spend) OVER (PARTITION BY country_code) AS country_share
FROM (
    SELECT country_code, user_id, count(*) AS purchases, round(sum(price), 2) AS spend
    FROM staged_purchases
    GROUP BY ALL
)
WHERE spend > 0
QUALIFY spend_rank <= 10
