WITH counts AS (
    SELECT error_group, field_path, value, count(*) AS n
    FROM (
        SELECT error_group, ip AS "Request.IpAddress", account AS "Request.QueryString.lac",
               Request.Headers['User-Agent'] AS "Request.Headers.User-Agent",
               Request.Data['GEOIP_COUNTRY_CODE'] AS "Request.Data.GEOIP_COUNTRY_CODE",
               MachineName, Version
        FROM reports
    ) UNPIVOT (value FOR field_path IN (COLUMNS(* EXCLUDE error_group)))
    WHERE value <> ''
    GROUP BY ALL
), sizes AS (
    SELECT error_group, count(*) AS group_reports, sum(count(*)) OVER () AS all_reports
    FROM reports GROUP BY error_group
)
SELECT error_group, field_path, value AS top_value, n AS value_reports, group_reports,
       sum(n) OVER (PARTITION BY field_path, value) / all_reports AS overall_share,
       n / group_reports / overall_share AS lift
FROM counts JOIN sizes USING (error_group)
QUALIFY row_number() OVER (PARTITION BY error_group, field_path ORDER BY n DESC, value) = 1
