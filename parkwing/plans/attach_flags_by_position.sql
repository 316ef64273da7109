WITH l AS (SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id FROM tickets),
     r AS (SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS position, file_path, line_no
           FROM archive_lines)
SELECT position, row_id, file_path, line_no FROM l JOIN r USING (position)
