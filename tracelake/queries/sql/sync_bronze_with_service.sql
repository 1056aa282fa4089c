WITH listed AS (
    SELECT collection_name, name || '.json' AS file_name, true AS is_listed,
           arg_max(body, (start_id, page_no, entry_no)) AS winner
    FROM walked_entries LEFT JOIN (
        SELECT url, body FROM api_responses
        WHERE status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
    ) USING (url)
    WHERE regexp_full_match(name, '[^/\\]+')
    GROUP BY ALL
), merged AS (
    SELECT collection_name, file_name, coalesce(is_complete, false) AS index_complete,
           CASE WHEN document IS NULL THEN 'inserted' WHEN winner IS NOT NULL THEN 'replaced'
                WHEN is_listed IS NULL AND is_complete THEN 'removed' ELSE 'kept' END AS action,
           CASE WHEN action <> 'removed' THEN coalesce(winner, document) END AS final
    FROM (SELECT * FROM entities WHERE harvest_no = 3)
    FULL JOIN listed USING (collection_name, file_name)
    LEFT JOIN (
        SELECT collection_name, bool_and(outcome IN ('followed', 'last')) AS is_complete
        FROM walked_entries GROUP BY ALL
    ) USING (collection_name)
    WHERE coalesce(winner, document) IS NOT NULL
)
SELECT * EXCLUDE final, try_cast(final ->> 'id' AS BIGINT) AS entity_id,
       try_cast(final ->> 'weight' AS BIGINT) AS weight, try_cast(final ->> 'power' AS BIGINT) AS power
FROM merged
