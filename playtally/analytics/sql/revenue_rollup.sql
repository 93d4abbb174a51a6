SELECT
    grouping(week_start, country_code, product_category)::INT AS rolled_up,
    week_start,
    country_code,
    product_category,
    count(*) AS purchases,
    count(*) FILTER (discount_applied) AS discounted_purchases,
    count(DISTINCT user_id) AS payers,
    coalesce(sum(price), 0)::DOUBLE AS revenue_usd
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM staged_purchases)
GROUP BY CUBE (week_start, country_code, product_category)
HAVING purchases > 0
