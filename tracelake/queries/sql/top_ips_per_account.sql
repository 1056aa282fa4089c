SELECT account, (row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, ip))::INT AS rank_no,
       ip, count(*) AS report_count,
       count(*) / sum(count(*)) OVER (PARTITION BY account) AS report_share
FROM reports
WHERE account IS NOT NULL AND ip <> ''
GROUP BY account, ip
QUALIFY rank_no <= 5
