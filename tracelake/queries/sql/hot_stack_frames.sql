SELECT frame.FileName AS file_name, frame.LineNumber AS line_number, frame.MethodName AS method_name,
       count(*) AS frame_count, count(DISTINCT report_id) AS report_count,
       count(*) FILTER (place = 1) AS thrown_count
FROM frames
GROUP BY ALL
