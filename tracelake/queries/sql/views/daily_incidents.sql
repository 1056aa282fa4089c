SELECT date, count(*) AS error_count FROM account_incidents GROUP BY date
