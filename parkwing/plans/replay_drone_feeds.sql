SELECT t.row_id, t.drone_id,
       CAST((row_number() OVER (PARTITION BY t.drone_id ORDER BY t.row_id) - 1) * d.send_interval_ms AS BIGINT)
         AS emit_offset_ms,
       TIMESTAMP '2024-03-01 00:00:00'
         + to_milliseconds((row_number() OVER (PARTITION BY t.drone_id ORDER BY t.row_id) - 1)
                           * d.send_interval_ms) AS emit_at
FROM tickets t JOIN drones d ON t.drone_id = d.drone_id
