-- Each frame of each report once.
SELECT *, concat(frame.ClassName, '::', frame.MethodName) AS method
FROM (
    SELECT report_id, error_group, unnest(Error.StackTrace) AS frame,
           generate_subscripts(Error.StackTrace, 1) AS place
    FROM reports
)
