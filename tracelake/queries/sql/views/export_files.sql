-- Every file of the export; document is null unless the file is one JSON object.
SELECT *,
       content <> '' AND NOT is_hidden AS is_data,
       document ->> '$.Request.IpAddress' AS ip,
       document ->> '$.Request.QueryString.lac' AS account,
       document ->> '$.UserCustomData.tableName' AS table_name,
       document ->> '$.Error.ClassName' AS error_class,
       document ->> '$.OccurredOn' AS occurred_on,
       CASE WHEN json_type(document, '$.Error.StackTrace') = 'ARRAY'
            THEN json_array_length(document, '$.Error.StackTrace')::INT END AS frame_count
FROM (
    SELECT *,
           row_number() OVER (ORDER BY path) AS file_no,
           regexp_matches(path, '(^|/)[_.][^/]*$') AS is_hidden,
           ends_with(path, '.json') AND NOT contains(path, '/') AS is_top_json,
           CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{')
                THEN content END AS document
    FROM report_files
) LEFT JOIN valid_times ON (document ->> '$.OccurredOn') = time_text
