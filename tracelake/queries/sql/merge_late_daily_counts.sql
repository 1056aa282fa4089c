SELECT account, event_date,
       count(*) FILTER (received_at < TIMESTAMP '2024-03-20 12:00:00') AS first_count,
       count(*) AS error_count,
       CASE WHEN first_count = 0 THEN 'inserted'
            WHEN first_count = error_count THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM reports
WHERE account IS NOT NULL AND event_date IS NOT NULL
GROUP BY account, event_date
