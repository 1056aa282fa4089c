SELECT CASE WHEN hop NOT IN ('', 'unknown') THEN hop ELSE ip END AS client_ip, count(*) AS row_count,
       count(*) FILTER (hop NOT IN ('', 'unknown') AND hop IS DISTINCT FROM ip) AS relayed_rows
FROM (SELECT ip, trim(split_part(Request.Headers['X-Forwarded-For'], ',', 1), ' ') AS hop FROM staged)
GROUP BY client_ip
