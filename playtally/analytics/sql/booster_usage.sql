SELECT
    booster,
    difficulty_modifier,
    sum(len([entry FOR entry IN boosters_used IF entry = booster]))::BIGINT AS uses,
    count(*) AS completions,
    completions / any_value(of_difficulty) AS completion_share,
    avg(stars_earned) AS avg_stars
FROM (
    SELECT
        difficulty_modifier, stars_earned, boosters_used,
        count(*) OVER (PARTITION BY difficulty_modifier) AS of_difficulty,
        unnest(list_distinct(boosters_used)) AS booster
    FROM stage_events
    WHERE event_type = 'level_complete'
)
GROUP BY 1, 2
