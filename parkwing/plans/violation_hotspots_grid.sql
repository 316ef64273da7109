SELECT CAST(floor(latitude * 100) AS INT) AS cell_lat, CAST(floor(longitude * 100) AS INT) AS cell_lon,
       count(*) AS tickets, count(*) FILTER (WHERE alert = 1) AS alerts
FROM tickets WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
