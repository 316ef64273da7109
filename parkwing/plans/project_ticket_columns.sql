SELECT summons_number, plate_id, registration_state, plate_type, issue_date, violation_code,
       vehicle_body_type, vehicle_make, vehicle_expiration_date, violation_time, vehicle_color,
       vehicle_year, latitude, longitude
FROM violations_raw
