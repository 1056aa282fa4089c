SELECT (row_number() OVER (ORDER BY count(*) DESC, ip NULLS LAST))::INT AS rank_no,
       ip AS RequestIpAddress, count(*) AS IpCount
FROM staged
GROUP BY ip
QUALIFY rank_no <= 20
