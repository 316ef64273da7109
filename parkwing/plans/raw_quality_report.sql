WITH cells AS (
  FROM violations_raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
t AS (
  SELECT column_name, v, regexp_replace(v, '^\s+|\s+$', '', 'g') AS s FROM cells),
f AS (
  SELECT column_name, v, s, (v IS NULL OR s = '') AS missing FROM t)
SELECT column_name, count(*) AS rows,
       count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE NOT missing AND v <> s) AS padded,
       count(*) FILTER (WHERE NOT missing AND CASE
         WHEN column_name IN ('summons_number', 'violation_code', 'vehicle_expiration_date', 'issuer_precinct')
           THEN NOT regexp_full_match(s, '[+-]?[0-9]+')
         WHEN column_name IN ('vehicle_year', 'latitude', 'longitude')
           THEN NOT regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         WHEN column_name = 'violation_time'
           THEN NOT regexp_full_match(s, '(0[1-9]|1[0-2])[0-5][0-9][AP]')
         WHEN column_name = 'issue_date'
           THEN NOT (regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     AND try_strptime(s, '%m/%d/%Y') IS NOT NULL)
         ELSE false END) AS invalid
FROM f GROUP BY column_name
