SELECT ip, row_count, row_number() OVER ranking AS rank_no,
       (sum(row_count) OVER ranking)::BIGINT AS running_count,
       running_count / sum(row_count) OVER () AS running_share
FROM (SELECT ip, count(*) AS row_count FROM staged WHERE ip <> '' GROUP BY ip)
WINDOW ranking AS (ORDER BY row_count DESC, ip)
