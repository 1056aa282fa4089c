WITH known AS (
    SELECT DISTINCT collection_name, unnest(json_keys(document)) AS field_name FROM entities
), counts AS (
    SELECT collection_name, harvest_no, field_name, count(*) AS document_count,
           count(*) FILTER (list_contains(json_keys(document), field_name)) AS present_count
    FROM entities JOIN known USING (collection_name)
    GROUP BY ALL
)
SELECT *, CASE sign(present_count) - sign(lag(present_count) OVER harvests)
               WHEN 1 THEN 'added' WHEN -1 THEN 'dropped' END AS drift
FROM counts
WINDOW harvests AS (PARTITION BY collection_name, field_name ORDER BY harvest_no)
