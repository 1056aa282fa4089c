SELECT first_class, error_class AS next_class, count(*) AS pair_count, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY first_class) AS pair_share
FROM (
    SELECT user_id, error_class, lag(error_class) OVER timeline AS first_class,
           occurred_at - lag(occurred_at) OVER timeline AS pause
    FROM reports
    WHERE user_id <> '' AND error_class IS NOT NULL AND occurred_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY occurred_at, report_id)
)
WHERE pause <= INTERVAL 300 SECONDS
GROUP BY first_class, error_class
