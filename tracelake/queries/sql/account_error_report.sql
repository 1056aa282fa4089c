SELECT 'day' AS section, date::VARCHAR AS item, error_count::DOUBLE AS figure FROM daily_incidents
UNION ALL
SELECT 'table', table_name, count(*) FROM account_incidents WHERE table_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT unnest(['from', 'to']), unnest([min(date), max(date)])::VARCHAR, NULL
FROM account_incidents
HAVING count(*) > 0
UNION ALL
SELECT 'total', 'files', count(*) FROM export_files WHERE is_top_json
UNION ALL
SELECT 'total', 'incidents', count(*) FROM account_incidents
UNION ALL
SELECT 'stat', unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([count, mean, std, min, p25, p50, p75, max])
FROM daily_statistics
WHERE count > 0
