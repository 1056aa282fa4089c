-- Each valid time text of the stage or the export, with its own date and its UTC instant.
SELECT time_text, local_time::DATE AS event_date,
       local_time - to_minutes(offset_minutes) AS occurred_at
FROM (
    SELECT time_text,
           try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS local_time,
           CASE WHEN regexp_matches(time_text, '[+-]\d\d:\d\d$')
                THEN (time_text[-6] || '1')::INT * (60 * time_text[-5:-4]::INT + time_text[-2:]::INT)
                ELSE 0 END AS offset_minutes
    FROM (
        SELECT OccurredOn AS time_text FROM crash_reports
        UNION SELECT CASE WHEN json_valid(content) THEN content ->> '$.OccurredOn' END FROM report_files
    )
    WHERE regexp_full_match(
        time_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?')
)
WHERE year(local_time) > 0 AND abs(offset_minutes) <= 18 * 60
