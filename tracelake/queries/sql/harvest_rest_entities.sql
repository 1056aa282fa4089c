SELECT page_id, entry_no, collection_name, name, url, outcome,
       CASE WHEN outcome = 'written' THEN collection_name || '/' || name || '.json' END AS file_path,
       CASE WHEN outcome = 'written' THEN try_cast(document ->> 'id' AS BIGINT) END AS entity_id
FROM index_entries
