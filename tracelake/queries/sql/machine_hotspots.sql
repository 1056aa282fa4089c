SELECT hour_start, MachineName AS machine_name, count(*) AS report_count,
       (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_reports,
       count(DISTINCT nullif(ip, '')) AS ips
FROM (SELECT *, date_trunc('hour', occurred_at) AS hour_start FROM reports)
WHERE hour_start IS NOT NULL
GROUP BY hour_start, MachineName
QUALIFY MachineName IS NOT NULL AND report_count >= 5 AND 2 * report_count > hour_reports
