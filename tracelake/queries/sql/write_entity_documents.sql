SELECT collection_name || '/' || file_name AS path, strlen(arg_max(content, harvest_no)) AS size_bytes,
       sha256(arg_max(content, harvest_no)) AS sha256
FROM entities
GROUP BY path
