SELECT id, name, moves FROM creature_rows WHERE harvest_no = 3 AND content <> ''
