-- Each entry of each page that a walk of the linked index visits.
WITH RECURSIVE good_pages AS (
    SELECT url, json_extract(page, '$.results[*]') AS results,
           CASE WHEN json_type(page, '$.next') = 'VARCHAR' THEN nullif(page ->> 'next', '') END AS next
    FROM (SELECT url, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS page FROM api_pages)
    WHERE json_type(page, '$.results') = 'ARRAY'
), visits AS (
    SELECT start_id, collection_name, url, [url] AS trail FROM api_starts
    UNION ALL
    SELECT start_id, collection_name, next, list_append(trail, next)
    FROM visits JOIN good_pages USING (url)
    WHERE NOT list_contains(trail, next)
)
SELECT start_id, collection_name, page_no, page_url, outcome, entry_no,
       results[entry_no] ->> 'name' AS name, results[entry_no] ->> 'url' AS url
FROM (
    SELECT start_id, collection_name, len(trail)::INT AS page_no, url AS page_url, results,
           CASE WHEN results IS NULL THEN 'failed' WHEN next IS NULL THEN 'last'
                WHEN list_contains(trail, next) THEN 'loop' ELSE 'followed' END AS outcome,
           unnest(CASE WHEN len(results) > 0 THEN range(1, len(results) + 1) ELSE [0] END)::INT AS entry_no
    FROM visits LEFT JOIN good_pages USING (url)
)
