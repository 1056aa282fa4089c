SELECT ip, count(*) AS report_count, count(DISTINCT nullif(account, '')) AS accounts,
       count(DISTINCT nullif(user_id, '')) AS users,
       count(DISTINCT nullif(Request.Headers['User-Agent'], '')) AS user_agents,
       min(occurred_at) AS first_seen, max(occurred_at) AS last_seen,
       (SELECT error_class FROM reports WHERE ip = own.ip AND error_class IS NOT NULL
        GROUP BY error_class ORDER BY count(*) DESC, error_class LIMIT 1) AS top_error_class
FROM reports AS own
WHERE ip <> ''
GROUP BY ip
