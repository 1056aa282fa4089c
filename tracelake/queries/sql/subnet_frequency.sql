SELECT CASE WHEN len(parts) = 4
             AND list_bool_and([try_cast(p AS UTINYINT)::VARCHAR IS NOT DISTINCT FROM p FOR p IN parts])
            THEN array_to_string(parts[:3], '.') || '.0/24' END AS subnet,
       count(*) AS row_count, count(DISTINCT ip) AS ips
FROM (SELECT ip, string_split(ip, '.') AS parts FROM staged)
GROUP BY subnet
