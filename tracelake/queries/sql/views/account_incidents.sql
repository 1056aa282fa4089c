SELECT event_date AS date, table_name
FROM export_files
WHERE is_top_json AND account = '5D0E7B42-9C1A-4F63-B8E5-27A4C6D90F13' AND event_date IS NOT NULL
