SELECT row_number() OVER (ORDER BY summons_number NULLS FIRST, plate_id NULLS FIRST,
         registration_state NULLS FIRST, plate_type NULLS FIRST, issue_date NULLS FIRST,
         violation_code NULLS FIRST, vehicle_body_type NULLS FIRST, vehicle_make NULLS FIRST,
         issuing_agency NULLS FIRST, street_name NULLS FIRST, violation_county NULLS FIRST,
         issuer_precinct NULLS FIRST, vehicle_expiration_date NULLS FIRST, violation_time NULLS FIRST,
         vehicle_color NULLS FIRST, vehicle_year NULLS FIRST, latitude NULLS FIRST,
         longitude NULLS FIRST) - 1 AS row_index,
       *
FROM violations_raw
