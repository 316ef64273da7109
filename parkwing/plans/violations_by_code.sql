SELECT violation_code, count(*) AS tickets, count(*) FILTER (WHERE alert = 1) AS alerts,
       count(*) / sum(count(*)) OVER () AS share
FROM tickets GROUP BY violation_code
