SELECT *,
       (SELECT coalesce(sum(error_count), 0)::BIGINT FROM account_days
        WHERE account = today.account
          AND event_date BETWEEN today.event_date - 14 AND today.event_date - 1) AS prior_count,
       (SELECT table_name FROM reports
        WHERE account = today.account AND event_date = today.event_date AND table_name IS NOT NULL
        GROUP BY table_name ORDER BY count(*) DESC, table_name LIMIT 1) AS top_table
FROM account_days AS today
WHERE error_count >= 5 AND 14 * error_count >= 3 * prior_count
