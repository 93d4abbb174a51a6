WITH completions AS (
    SELECT * FROM stage_events WHERE event_type = 'level_complete' AND level_number IS NOT NULL
),
tops AS (SELECT max(level_number) AS top_level FROM completions GROUP BY user_id)
SELECT
    level_number,
    players,
    count(*) AS reached,
    count(*) FILTER (top_level = level_number) AS stopped,
    stopped / reached AS drop_off_rate,
    reached / (SELECT count(*) FROM tops) AS reached_share
FROM (SELECT level_number, count(DISTINCT user_id) AS players FROM completions GROUP BY 1)
JOIN tops ON top_level >= level_number
GROUP BY 1, 2
