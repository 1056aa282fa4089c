SELECT ip, count(*) AS report_count, max(recent) AS peak_reports,
       first(occurred_at ORDER BY recent DESC, occurred_at) AS peak_at
FROM (
    SELECT ip, occurred_at,
           count(*) OVER (PARTITION BY ip ORDER BY epoch_us(occurred_at)
                          RANGE 59999999 PRECEDING) AS recent
    FROM reports
    WHERE ip <> '' AND occurred_at IS NOT NULL
)
GROUP BY ip
