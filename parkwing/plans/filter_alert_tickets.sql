SELECT row_id, summons_number, plate_id, violation_code, violation_time, latitude, longitude,
       image_id, drone_id
FROM tickets WHERE alert = 1
