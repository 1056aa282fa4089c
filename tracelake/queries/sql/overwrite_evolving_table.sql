WITH cells AS (
    SELECT harvest_no, document, unnest(json_keys(document)) AS column_name
    FROM creature_rows
    WHERE harvest_no IN (1, 2)
)
SELECT unnest(CASE WHEN max(harvest_no) = 2 THEN ['replace', 'merge'] ELSE ['merge'] END) AS schema_mode,
       column_name,
       (SELECT count(document) FROM creature_rows WHERE harvest_no = 2) AS table_rows,
       count(document ->> column_name) FILTER (harvest_no = 2) AS filled_rows
FROM cells
GROUP BY column_name
