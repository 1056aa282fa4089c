SELECT report_id, event_date, table_name FROM reports WHERE account IS NULL AND event_date IS NOT NULL
