SELECT path, 'Raw/crashes/' || path AS object_key, strlen(content) AS size_bytes,
       sha256(content) AS sha256
FROM report_files
