SELECT ip AS RequestIpAddress, count(*) FILTER (is_old) AS old_count,
       count(*) FILTER (NOT is_old) AS added_count, count(*) AS IpCount,
       CASE WHEN old_count = 0 THEN 'inserted'
            WHEN added_count = 0 THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM (
    SELECT Request.IpAddress AS ip, true AS is_old FROM crash_reports
    UNION ALL SELECT ip, false FROM export_files WHERE is_data
)
GROUP BY ip
