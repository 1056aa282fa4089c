SELECT path, strlen(content) AS size_bytes FROM export_files WHERE is_top_json
