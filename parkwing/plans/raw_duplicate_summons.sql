SELECT summons_number, sum(n) AS row_count, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM violations_raw GROUP BY ALL)
GROUP BY summons_number HAVING sum(n) >= 2
