SELECT (3 - bit_count(grouping(country, region, city)))::INT AS geo_level, country, region, city,
       count(*) AS report_count, count(DISTINCT nullif(ip, '')) AS ips
FROM (
    SELECT ip, Request.Data['GEOIP_COUNTRY_CODE'] AS country, Request.Data['GEOIP_REGION'] AS region,
           Request.Data['GEOIP_CITY'] AS city
    FROM reports
)
GROUP BY ROLLUP (country, region, city)
