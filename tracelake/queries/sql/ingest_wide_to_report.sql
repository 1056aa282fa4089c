SELECT ip AS RequestIpAddress, sum(frame_count)::BIGINT AS IpCount
FROM export_files
WHERE is_data AND frame_count > 0
GROUP BY ip
