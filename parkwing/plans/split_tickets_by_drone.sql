SELECT * FROM tickets WHERE drone_id IN (SELECT drone_id FROM drones)
