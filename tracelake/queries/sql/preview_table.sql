SELECT report_id, Request.IpAddress AS RequestIpAddress FROM crash_reports ORDER BY report_id LIMIT 10
