WITH RECURSIVE sightings AS (
    SELECT ip, nullif(user_id, '') AS user_id, count(*) AS n FROM reports WHERE ip <> '' GROUP BY ALL
), links AS (
    SELECT DISTINCT a.ip, b.ip AS other FROM sightings AS a JOIN sightings AS b USING (user_id)
), reached(origin, ip) AS (
    SELECT DISTINCT ip, ip FROM sightings
    UNION
    SELECT origin, other FROM reached JOIN links USING (ip) WHERE origin < other
)
SELECT ip, cluster_id, count(*) OVER clusters AS cluster_ips,
       (sum(n) OVER clusters)::BIGINT AS cluster_reports
FROM (SELECT ip, min(origin) AS cluster_id FROM reached GROUP BY ip)
JOIN (SELECT ip, sum(n) AS n FROM sightings GROUP BY ip) USING (ip)
WINDOW clusters AS (PARTITION BY cluster_id)
