SELECT received_at::DATE AS arrival_date, count(*) AS report_count,
       count(*) FILTER (delay < 0) AS early_reports, count(*) FILTER (delay > 3600) AS late_reports,
       quantile_cont(delay, 0.5) AS median_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
       max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(occurred_at)) / 1e6 AS delay FROM reports)
WHERE delay IS NOT NULL
GROUP BY ALL
