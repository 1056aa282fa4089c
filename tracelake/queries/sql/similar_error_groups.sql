WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY error_group) AS size
    FROM (SELECT DISTINCT error_group, method FROM frames)
)
SELECT a.error_group AS group_a, b.error_group AS group_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.method = b.method AND a.error_group < b.error_group
GROUP BY a.error_group, b.error_group, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
