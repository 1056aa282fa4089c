SELECT harvest_no, content, document, try_cast(document ->> 'id' AS BIGINT) AS id,
       document ->> 'name' AS name,
       CASE WHEN json_type(document, '$.moves') = 'ARRAY' THEN [
           CASE WHEN json_type(move) = 'OBJECT'
                THEN {'name': move ->> 'name', 'level': try_cast(move ->> 'level' AS BIGINT)} END
           FOR move IN json_extract(document, '$.moves[*]')
       ] END AS moves
FROM entity_files
WHERE collection_name = 'creatures'
