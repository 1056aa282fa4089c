SELECT try_cast(document ->> 'id' AS BIGINT) AS id, document ->> 'name' AS name,
       try_cast(document ->> 'accuracy' AS DOUBLE) AS accuracy
FROM entities
WHERE collection_name = 'moves'
