SELECT * FROM walked_entries
