SELECT row_number() OVER (ORDER BY count(*) DESC, ip NULLS LAST) AS row_no,
       ip AS RequestIpAddress, count(*) AS IpCount, min(Error.Message) AS message,
       to_json(list_sort(list_distinct(list(Request.HttpMethod))))::VARCHAR AS methods
FROM staged
GROUP BY ip
