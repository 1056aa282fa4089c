SELECT path,
       CASE WHEN NOT json_valid(content) THEN 'malformed'
            WHEN document IS NULL THEN 'not_object'
            WHEN account = '5D0E7B42-9C1A-4F63-B8E5-27A4C6D90F13' AND occurred_on <> ''
                 AND event_date IS NULL THEN 'bad_time' END AS reason
FROM export_files
WHERE is_top_json AND reason IS NOT NULL
