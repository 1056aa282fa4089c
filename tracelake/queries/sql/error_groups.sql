SELECT error_group, count(*) AS report_count, count(DISTINCT nullif(user_id, '')) AS users,
       count(DISTINCT nullif(account, '')) AS accounts, min(occurred_at) AS first_seen,
       max(occurred_at) AS last_seen, min(report_id) AS example_report_id,
       first(Error.Message ORDER BY report_id) AS example_message
FROM reports
GROUP BY error_group
