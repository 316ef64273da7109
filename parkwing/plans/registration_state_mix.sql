SELECT nullif(upper(regexp_replace(registration_state, '^\s+|\s+$', '', 'g')), '') AS state,
       count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share
FROM tickets GROUP BY ALL
