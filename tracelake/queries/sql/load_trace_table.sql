SELECT DISTINCT ip AS RequestIpAddress
FROM export_files
WHERE is_data AND is_top_json AND frame_count > 0
