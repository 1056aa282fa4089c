SELECT count(*) AS files, (SELECT count(*) FROM account_incidents) AS incidents
FROM export_files
WHERE is_top_json
