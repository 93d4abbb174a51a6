SELECT
    user_id, version, segment_id, ab_test_group, country_code, platform, device_type,
    min(event_timestamp) AS valid_from,
    lead(min(event_timestamp)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
    version = max(version) OVER (PARTITION BY user_id) AS is_current,
    count(*) AS event_count
FROM (
    SELECT
        *,
        sum(if(changed, 1, 0))
            OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id)::BIGINT AS version
    FROM (
        SELECT
            *,
            [segment_id, ab_test_group, country_code, platform, device_type] AS attributes,
            attributes IS DISTINCT FROM lag(attributes)
                OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS changed
        FROM stage_events
    )
)
GROUP BY user_id, version, segment_id, ab_test_group, country_code, platform, device_type
