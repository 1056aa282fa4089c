SELECT path,
       CASE WHEN document IS NOT NULL THEN 'parsed'
            WHEN json_valid(content) THEN 'not_object'
            ELSE 'malformed' END AS status,
       error_class
FROM export_files
WHERE is_top_json
