WITH latest AS (
    SELECT * FROM entities WHERE harvest_no = 3
), listed AS (
    SELECT file_name, generate_subscripts(moves, 1)::INT AS move_no,
           unnest(moves) ->> 'name' AS move_name, try_cast(unnest(moves) ->> 'level' AS BIGINT) AS move_level
    FROM (SELECT *, json_extract(document, '$.moves[*]') AS moves FROM latest)
    WHERE collection_name = 'creatures'
)
SELECT listed.*, m.document IS NOT NULL AS move_found, try_cast(m.document ->> 'power' AS BIGINT) AS move_power,
       m.document ->> 'type' AS type_name, t.document IS NOT NULL AS type_found,
       t.document ->> 'damage_class' AS damage_class
FROM listed
LEFT JOIN latest AS m ON m.collection_name = 'moves' AND m.file_name = move_name || '.json'
LEFT JOIN latest AS t ON t.collection_name = 'types' AND t.file_name = (m.document ->> 'type') || '.json'
