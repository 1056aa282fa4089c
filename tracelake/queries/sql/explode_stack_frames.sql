SELECT report_id, frame_no, frame.LineNumber AS line_number, frame.ClassName AS class_name,
       frame.FileName AS file_name, frame.MethodName AS method_name
FROM (
    SELECT report_id, generate_subscripts(Error.StackTrace, 1)::INT AS frame_no,
           unnest(Error.StackTrace) AS frame
    FROM crash_reports
)
