SELECT folders[1] AS zone, folders[2] AS folder, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes,
       make_timestamp(epoch_us(max(modified_at))) AS last_modified
FROM (SELECT *, string_split(object_key, '/')[:-2] AS folders FROM bucket_objects)
WHERE NOT ends_with(object_key, '/')
GROUP BY ALL
