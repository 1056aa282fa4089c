SELECT path, ip AS RequestIpAddress
FROM export_files
WHERE is_data AND file_no > (SELECT count(*) // 2 FROM report_files)
