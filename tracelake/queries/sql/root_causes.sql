WITH RECURSIVE chain(report_id, chain_depth, outer_class, root_class, root_message, inner_error) AS (
    SELECT report_id, 0, error_class, error_class, Error.Message,
           CASE WHEN json_valid(Error.InnerError) THEN Error.InnerError::JSON END
    FROM reports
    WHERE Error IS NOT NULL
    UNION ALL
    SELECT report_id, chain_depth + 1, outer_class, inner_error ->> 'ClassName',
           inner_error ->> 'Message', inner_error -> 'InnerError'
    FROM chain
    WHERE json_type(inner_error) = 'OBJECT'
)
SELECT * EXCLUDE (inner_error) FROM chain WHERE json_type(inner_error) IS DISTINCT FROM 'OBJECT'
