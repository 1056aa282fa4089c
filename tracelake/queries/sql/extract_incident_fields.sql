SELECT path, occurred_on, account AS lac, table_name, event_date
FROM export_files
WHERE is_top_json AND document IS NOT NULL
