SELECT row_id, summons_number, drone_id FROM tickets
WHERE drone_id IS NULL OR drone_id NOT IN (SELECT drone_id FROM drones WHERE drone_id IS NOT NULL)
