SELECT row_id, violation_time,
       substr(violation_time, 1, 2) || ':' || substr(violation_time, 3, 2) || ' '
         || substr(violation_time, 5, 1) || 'M' AS display
FROM tickets
