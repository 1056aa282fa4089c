SELECT ip AS RequestIpAddress, count(*) AS IpCount FROM export_files WHERE is_data GROUP BY ip
