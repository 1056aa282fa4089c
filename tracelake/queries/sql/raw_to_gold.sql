SELECT event_date, error_class, count(DISTINCT content) AS report_count, count(DISTINCT ip) AS ips,
       count(DISTINCT account) AS accounts
FROM export_files
WHERE is_data AND event_date IS NOT NULL
GROUP BY ALL
