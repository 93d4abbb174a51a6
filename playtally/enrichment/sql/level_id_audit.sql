SELECT
    level_number,
    level_id,
    format('world_{}_level_{}', floor(level_number / 10)::BIGINT + 1, level_number)
        AS expected_level_id,
    count(*) AS event_count,
    count(DISTINCT user_id) AS users
FROM stage_events
WHERE event_type = 'level_complete' AND level_number IS NOT NULL
  AND level_id IS DISTINCT FROM expected_level_id
GROUP BY ALL
