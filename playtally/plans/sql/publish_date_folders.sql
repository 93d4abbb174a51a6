SELECT
    'events/date=' || landing_date || '/' AS folder,
    count(*) AS row_count,
    count(DISTINCT event_id) AS event_ids,
    count(*) - count(event_id) AS rows_without_id,
    coalesce(sum(len(boosters_used)), 0)::BIGINT AS booster_entries
FROM landing_events
GROUP BY 1
