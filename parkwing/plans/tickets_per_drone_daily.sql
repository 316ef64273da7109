SELECT drone_id,
       CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END AS issue_day,
       count(*) AS tickets, count(*) FILTER (WHERE alert = 1) AS alerts
FROM tickets GROUP BY ALL
