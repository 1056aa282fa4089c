SELECT account, table_name, count(*) AS error_count,
       count(*) / sum(count(*)) OVER (PARTITION BY account) AS error_share
FROM reports
WHERE account IS NOT NULL AND event_date IS NOT NULL
GROUP BY account, table_name
QUALIFY table_name IS NOT NULL
