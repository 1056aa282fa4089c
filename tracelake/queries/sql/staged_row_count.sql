SELECT count(*) AS staged_rows, count(*) + 1 AS next_position,
       count(DISTINCT source_file) AS staged_files
FROM crash_reports
