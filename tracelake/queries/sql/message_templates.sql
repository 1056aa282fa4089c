SELECT error_class,
       trim(regexp_replace(split_part(Error.Message, chr(10), 1), '[0-9]+', '#', 'g'), ' ') AS template,
       count(*) AS report_count, count(DISTINCT Error.Message) AS variants,
       min(report_id) AS example_report_id
FROM reports
WHERE Error.Message IS NOT NULL
GROUP BY ALL
