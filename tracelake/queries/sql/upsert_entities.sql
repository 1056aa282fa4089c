SELECT collection_name, file_name, min(harvest_no) AS first_harvest, max(harvest_no) AS last_harvest,
       try_cast(arg_max(document, harvest_no) ->> 'id' AS BIGINT) AS entity_id,
       arg_max(document, harvest_no) AS content
FROM entities
GROUP BY collection_name, file_name
