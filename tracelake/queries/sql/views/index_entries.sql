-- Each entry of the index with its document and what a harvest makes of it.
SELECT *,
       CASE WHEN NOT coalesce(regexp_full_match(name, '[^/\\]+'), false) THEN 'bad_name'
            WHEN document IS NULL THEN 'failed'
            WHEN count(document) OVER (PARTITION BY collection_name, name
                                       ORDER BY page_id DESC, entry_no DESC) > 1 THEN 'replaced'
            ELSE 'written' END AS outcome
FROM (
    SELECT page_id, generate_subscripts(results, 1)::INT AS entry_no, collection_name,
           unnest(results) ->> 'name' AS name, unnest(results) ->> 'url' AS url
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
        FROM api_index
    )
) LEFT JOIN (
    SELECT url, body AS document
    FROM api_responses
    WHERE status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
) USING (url)
