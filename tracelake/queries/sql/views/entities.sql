SELECT * FROM entity_files WHERE document IS NOT NULL
