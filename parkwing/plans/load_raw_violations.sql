WITH t AS (
  SELECT *,
         regexp_replace(summons_number, '^\s+|\s+$', '', 'g') AS t_summons_number,
         regexp_replace(violation_code, '^\s+|\s+$', '', 'g') AS t_violation_code,
         regexp_replace(vehicle_expiration_date, '^\s+|\s+$', '', 'g') AS t_vehicle_expiration_date,
         regexp_replace(vehicle_year, '^\s+|\s+$', '', 'g') AS t_vehicle_year,
         regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS t_latitude,
         regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS t_longitude
  FROM violations_raw)
SELECT
       CASE WHEN t_summons_number IS NULL OR t_summons_number = '' THEN NULL ELSE CASE WHEN regexp_full_match(t_summons_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t_summons_number AS DECIMAL(38,10)) = trunc(TRY_CAST(t_summons_number AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(t_summons_number AS DECIMAL(38,10)) AS BIGINT) END END AS summons_number,
       nullif(plate_id, '') AS plate_id,
       nullif(registration_state, '') AS registration_state,
       nullif(plate_type, '') AS plate_type,
       nullif(issue_date, '') AS issue_date,
       CASE WHEN t_violation_code IS NULL OR t_violation_code = '' THEN NULL ELSE CASE WHEN regexp_full_match(t_violation_code, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t_violation_code AS DECIMAL(38,10)) = trunc(TRY_CAST(t_violation_code AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(t_violation_code AS DECIMAL(38,10)) AS INTEGER) END END AS violation_code,
       nullif(vehicle_body_type, '') AS vehicle_body_type,
       nullif(vehicle_make, '') AS vehicle_make,
       CASE WHEN t_vehicle_expiration_date IS NULL OR t_vehicle_expiration_date = '' THEN NULL ELSE CASE WHEN regexp_full_match(t_vehicle_expiration_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t_vehicle_expiration_date AS DECIMAL(38,10)) = trunc(TRY_CAST(t_vehicle_expiration_date AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(t_vehicle_expiration_date AS DECIMAL(38,10)) AS INTEGER) END END AS vehicle_expiration_date,
       nullif(violation_time, '') AS violation_time,
       nullif(vehicle_color, '') AS vehicle_color,
       CASE WHEN t_vehicle_year IS NULL OR t_vehicle_year = '' THEN NULL ELSE CASE WHEN regexp_full_match(t_vehicle_year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_vehicle_year AS DOUBLE) END END AS vehicle_year,
       CASE WHEN t_latitude IS NULL OR t_latitude = '' THEN NULL ELSE CASE WHEN regexp_full_match(t_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_latitude AS DOUBLE) END END AS latitude,
       CASE WHEN t_longitude IS NULL OR t_longitude = '' THEN NULL ELSE CASE WHEN regexp_full_match(t_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_longitude AS DOUBLE) END END AS longitude,
       list_filter([
         CASE WHEN NOT (t_summons_number IS NULL OR t_summons_number = '') AND (CASE WHEN regexp_full_match(t_summons_number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t_summons_number AS DECIMAL(38,10)) = trunc(TRY_CAST(t_summons_number AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(t_summons_number AS DECIMAL(38,10)) AS BIGINT) END) IS NULL THEN 'summons_number' END,
         CASE WHEN NOT (t_violation_code IS NULL OR t_violation_code = '') AND (CASE WHEN regexp_full_match(t_violation_code, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t_violation_code AS DECIMAL(38,10)) = trunc(TRY_CAST(t_violation_code AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(t_violation_code AS DECIMAL(38,10)) AS INTEGER) END) IS NULL THEN 'violation_code' END,
         CASE WHEN NOT (t_vehicle_expiration_date IS NULL OR t_vehicle_expiration_date = '') AND (CASE WHEN regexp_full_match(t_vehicle_expiration_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t_vehicle_expiration_date AS DECIMAL(38,10)) = trunc(TRY_CAST(t_vehicle_expiration_date AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(t_vehicle_expiration_date AS DECIMAL(38,10)) AS INTEGER) END) IS NULL THEN 'vehicle_expiration_date' END,
         CASE WHEN NOT (t_vehicle_year IS NULL OR t_vehicle_year = '') AND (CASE WHEN regexp_full_match(t_vehicle_year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_vehicle_year AS DOUBLE) END) IS NULL THEN 'vehicle_year' END,
         CASE WHEN NOT (t_latitude IS NULL OR t_latitude = '') AND (CASE WHEN regexp_full_match(t_latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_latitude AS DOUBLE) END) IS NULL THEN 'latitude' END,
         CASE WHEN NOT (t_longitude IS NULL OR t_longitude = '') AND (CASE WHEN regexp_full_match(t_longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_longitude AS DOUBLE) END) IS NULL THEN 'longitude' END], lambda x: x IS NOT NULL) AS invalid_fields
FROM t
