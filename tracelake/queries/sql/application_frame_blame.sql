SELECT frame.FileName AS file_name, frame.MethodName AS method_name, count(*) AS report_count,
       count(DISTINCT error_class) AS error_classes, avg(place) AS mean_depth
FROM reports LEFT JOIN (
    SELECT DISTINCT ON (report_id) report_id, frame, place
    FROM frames
    WHERE NOT contains(frame.FileName, '/vendor/')
    ORDER BY place
) USING (report_id)
GROUP BY ALL
