SELECT unnest(['parquet', 'json', 'csv']) AS stage_format, *
FROM (SELECT Request.IpAddress AS RequestIpAddress, count(*) AS IpCount FROM crash_reports GROUP BY ALL)
