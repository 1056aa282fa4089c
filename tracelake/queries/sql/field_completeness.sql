WITH paths AS (
    SELECT unnest(names) AS field_path, generate_subscripts(names, 1) AS place
    FROM (SELECT ['Error.Message', 'Error.ClassName', 'MachineName', 'Request.HostName',
                  'Request.Url', 'Request.IpAddress', 'Request.QueryString.lac',
                  'UserCustomData.tableName', 'User.Identifier', 'OccurredOn'] AS names)
), cells AS (
    SELECT report_id, unnest(range(1, 11)) AS place,
           unnest([Error.Message, error_class, MachineName, Request.HostName, Request.Url, ip,
                   account, table_name, user_id, OccurredOn]) AS value
    FROM staged
)
SELECT field_path, count(report_id) AS row_count, count(report_id) - count(value) AS null_rows,
       count(*) FILTER (value = '') AS empty_rows, count(DISTINCT value) AS distinct_values
FROM paths LEFT JOIN cells USING (place)
GROUP BY field_path
