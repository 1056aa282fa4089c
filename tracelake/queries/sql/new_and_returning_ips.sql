SELECT event_date, count(DISTINCT ip) AS active_ips,
       count(DISTINCT ip) FILTER (event_date = first_date) AS new_ips,
       active_ips - new_ips AS returning_ips,
       (sum(new_ips) OVER (ORDER BY event_date))::BIGINT AS known_ips
FROM (SELECT ip, event_date, min(event_date) OVER (PARTITION BY ip) AS first_date FROM staged)
WHERE ip <> '' AND event_date IS NOT NULL
GROUP BY event_date
