-- Per user and retention day: whether they had a session exactly that long after their first.
SELECT *, list_contains(session_days, first_day + days_since_install) AS retained
FROM (
    SELECT
        min(event_date) AS first_day,
        list(DISTINCT event_date) AS session_days,
        unnest([0, 1, 7, 14, 30]) AS days_since_install
    FROM session_facts
    GROUP BY user_id
)
