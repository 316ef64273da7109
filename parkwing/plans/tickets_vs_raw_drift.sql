SELECT t.row_id, t.summons_number,
       CASE WHEN EXISTS (SELECT 1 FROM violations_raw r WHERE r.summons_number = CAST(t.summons_number AS VARCHAR))
            THEN 'changed' ELSE 'absent' END AS reason
FROM tickets t
WHERE NOT EXISTS (
  SELECT 1 FROM violations_raw r
  WHERE r.summons_number = CAST(t.summons_number AS VARCHAR)
    AND nullif(r.plate_id, '') IS NOT DISTINCT FROM t.plate_id
    AND nullif(r.registration_state, '') IS NOT DISTINCT FROM t.registration_state
    AND nullif(r.plate_type, '') IS NOT DISTINCT FROM t.plate_type
    AND nullif(r.issue_date, '') IS NOT DISTINCT FROM t.issue_date
    AND nullif(r.vehicle_body_type, '') IS NOT DISTINCT FROM t.vehicle_body_type
    AND nullif(r.vehicle_make, '') IS NOT DISTINCT FROM t.vehicle_make
    AND nullif(r.violation_time, '') IS NOT DISTINCT FROM t.violation_time
    AND nullif(r.vehicle_color, '') IS NOT DISTINCT FROM t.vehicle_color)
