WITH RECURSIVE nodes(field_path, parents, value) AS (
    SELECT '', []::VARCHAR[], document::JSON
    FROM export_files
    WHERE is_top_json AND NOT is_hidden AND document IS NOT NULL
    UNION
    SELECT field_path || CASE WHEN is_list THEN '[]' ELSE '.' || key END,
           list_append(parents, field_path), member
    FROM (
        SELECT field_path, parents, json_type(value) = 'ARRAY' AS is_list,
               unnest(json_keys(value)) AS key,
               unnest(CASE WHEN is_list THEN list_append(json_extract(value, '$[*]'), 'null')
                           ELSE json_extract(value, '$.*') END) AS member
        FROM nodes
    )
), paths AS (
    SELECT field_path, parents,
           list(DISTINCT json_type(value)) FILTER (json_type(value) <> 'NULL') AS kinds,
           CASE WHEN kinds = ['OBJECT'] THEN 'struct'
                WHEN kinds = ['ARRAY'] THEN 'array'
                WHEN kinds = ['BOOLEAN'] THEN 'boolean'
                WHEN list_has_all(['BIGINT', 'UBIGINT'], kinds) THEN 'bigint'
                WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'double'
                ELSE 'string' END AS field_type
    FROM nodes
    WHERE field_path <> ''
    GROUP BY field_path, parents
)
SELECT field_path[2:] AS field_path, field_type
FROM paths
WHERE NOT EXISTS (
    SELECT * FROM paths AS above
    WHERE above.field_type = 'string' AND list_contains(paths.parents, above.field_path)
)
