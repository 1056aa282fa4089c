SELECT count(*) AS row_count FROM crash_reports
