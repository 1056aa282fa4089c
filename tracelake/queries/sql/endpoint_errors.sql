SELECT lower(Request.HostName) AS host_name, upper(Request.HttpMethod) AS http_method,
       array_to_string([regexp_replace(segment, '^[0-9]+$', '{id}') FOR segment IN segments], '/') AS route,
       count(*) AS report_count, count(DISTINCT nullif(ip, '')) AS ips
FROM (SELECT *, string_split(regexp_extract(Request.Url, '^[^?#]*'), '/') AS segments FROM reports)
GROUP BY host_name, http_method, route
