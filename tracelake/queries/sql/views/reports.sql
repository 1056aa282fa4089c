-- Each report once.
SELECT DISTINCT ON (report_id) * FROM staged
