SELECT CASE WHEN regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5][0-9][AaPp]') THEN
         CASE WHEN upper(substr(violation_time, 5, 1)) = 'P'
              THEN CASE WHEN CAST(substr(violation_time, 1, 2) AS INT) = 12 THEN 12
                        ELSE CAST(substr(violation_time, 1, 2) AS INT) + 12 END
              ELSE CASE WHEN CAST(substr(violation_time, 1, 2) AS INT) = 12 THEN 0
                        ELSE CAST(substr(violation_time, 1, 2) AS INT) END END
       END AS hour,
       count(*) AS tickets
FROM tickets GROUP BY ALL
