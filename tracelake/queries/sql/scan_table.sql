SELECT Request.IpAddress AS RequestIpAddress FROM crash_reports
