SELECT row_id, summons_number, plate_id, violation_time, alert, image_id, drone_id
FROM tickets ORDER BY row_id LIMIT 5
