SELECT ip AS RequestIpAddress, count(*) AS IpCount
FROM export_files
WHERE is_data AND file_no <= 2000
GROUP BY ip
