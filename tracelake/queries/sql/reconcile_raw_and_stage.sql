SELECT object_key, size_bytes, coalesce(copies, 0) AS staged_rows,
       CASE WHEN size_bytes IS NULL THEN 'raw_missing'
            WHEN copies IS NULL THEN 'not_staged'
            ELSE 'staged_again' END AS problem
FROM (
    SELECT * FROM bucket_objects
    WHERE starts_with(object_key, 'Raw/crashes/') AND size_bytes > 0
      AND NOT regexp_matches(object_key, '/[_.][^/]*$')
) FULL JOIN (
    SELECT source_file AS object_key, count(*) AS copies FROM crash_reports GROUP BY ALL
) USING (object_key)
WHERE size_bytes IS NULL OR copies IS DISTINCT FROM 1
