SELECT drone_id, count(*) AS tickets, count(*) FILTER (WHERE alert = 1) AS alerts,
       count(*) FILTER (WHERE alert = 1) / count(*) AS alert_rate
FROM tickets GROUP BY drone_id
