SELECT collection_name, column_name, table_rows, count(document ->> column_name) AS filled_rows
FROM (
    SELECT *, unnest(json_keys(document)) AS column_name
    FROM (
        SELECT *, count(*) OVER (PARTITION BY collection_name) AS table_rows
        FROM index_entries
        WHERE outcome = 'written'
    )
)
GROUP BY ALL
