SELECT map_name, entry.key AS map_key, count(*) AS row_count,
       count(*) FILTER (coalesce(entry.value, '') = '') AS blank_rows,
       count(DISTINCT entry.value) AS distinct_values
FROM (
    SELECT 'Request.QueryString' AS map_name, unnest(map_entries(Request.QueryString)) AS entry
    FROM crash_reports
    UNION ALL SELECT 'Request.Headers', unnest(map_entries(Request.Headers)) FROM crash_reports
    UNION ALL SELECT 'Request.Data', unnest(map_entries(Request.Data)) FROM crash_reports
    UNION ALL SELECT 'UserCustomData', unnest(map_entries(UserCustomData)) FROM crash_reports
)
GROUP BY ALL
