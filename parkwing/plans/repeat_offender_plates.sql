WITH t AS (
  SELECT nullif(upper(regexp_replace(plate_id, '^\s+|\s+$', '', 'g')), '') AS plate,
         nullif(upper(regexp_replace(registration_state, '^\s+|\s+$', '', 'g')), '') AS state
  FROM tickets),
p AS (SELECT plate, count(*) AS tickets, count(DISTINCT state) AS states
      FROM t WHERE plate IS NOT NULL GROUP BY plate)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, plate) AS INT) AS rank, plate, tickets, states
FROM p QUALIFY rank <= 100
