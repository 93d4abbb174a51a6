SELECT
    event_id, user_id, powerup_id, inventory_before, inventory_after,
    greatest(inventory_before, 1) - 1 AS expected_after
FROM stage_events
WHERE event_type = 'powerup_used' AND inventory_before IS NOT NULL
  AND inventory_after IS DISTINCT FROM expected_after
