SELECT row_id, summons_number,
       len(f) = 0 AS valid, f AS invalid_fields
FROM (SELECT row_id, summons_number,
             list_filter([
               CASE WHEN row_id IS NULL THEN 'row_id' END,
               CASE WHEN summons_number IS NULL THEN 'summons_number' END,
               CASE WHEN violation_code IS NULL THEN 'violation_code' END,
               CASE WHEN vehicle_expiration_date IS NULL THEN 'vehicle_expiration_date' END,
               CASE WHEN vehicle_year IS NULL THEN 'vehicle_year' END,
               CASE WHEN latitude IS NULL THEN 'latitude' END,
               CASE WHEN longitude IS NULL THEN 'longitude' END,
               CASE WHEN alert IS NULL THEN 'alert' END], lambda x: x IS NOT NULL) AS f
      FROM tickets)
