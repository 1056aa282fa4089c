-- Every harvested file; document is null unless the file is one JSON object.
SELECT *,
       CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS document
FROM (
    SELECT 'creatures' AS collection_name, * FROM creature_files
    UNION ALL SELECT 'moves', * FROM move_files
    UNION ALL SELECT 'types', * FROM type_files
)
