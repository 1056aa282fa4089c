SELECT RequestHostName, RequestHttpMethod, count(*) AS frame_rows,
       count(DISTINCT RequestIpAddress) AS ips, count(DISTINCT lac) AS accounts
FROM flat_traces
GROUP BY ALL
