SELECT row_number() OVER (ORDER BY object_key) AS file_no, 's3a://lake/' || object_key AS uri,
       size_bytes, (file_no - 1) // 5000 + 1 AS chunk_no
FROM bucket_objects
WHERE starts_with(object_key, 'Raw/crashes/')
