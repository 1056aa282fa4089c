WITH counts AS (
    SELECT Version AS version, error_group, count(*) AS report_count,
           dense_rank() OVER (ORDER BY string_split(Version, '.')::INT[]) AS release_no
    FROM reports
    WHERE regexp_full_match(Version, '(0|[1-9][0-9]{0,8})(\.(0|[1-9][0-9]{0,8})){2}')
    GROUP BY Version, error_group
)
SELECT now.version, now.error_group, now.report_count, coalesce(was.report_count, 0) AS previous_count,
       CASE WHEN now.release_no = min(now.release_no) OVER (PARTITION BY now.error_group) THEN 'new'
            WHEN previous_count > 0 THEN 'ongoing'
            ELSE 'returned' END AS status
FROM counts AS now
LEFT JOIN counts AS was ON was.error_group = now.error_group AND was.release_no = now.release_no - 1
