SELECT *, sum(error_count) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS week_mean,
       (sum(error_count) OVER by_date)::BIGINT AS running_total
FROM account_days
WINDOW by_date AS (PARTITION BY account ORDER BY event_date)
