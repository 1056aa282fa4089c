SELECT table_name, count(*) AS error_count
FROM account_incidents
WHERE table_name IS NOT NULL
GROUP BY table_name
ORDER BY table_name
