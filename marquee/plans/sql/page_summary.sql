SELECT genre, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(greatest(1, ceil(COUNT(*) / 10.0)) AS BIGINT) AS pages
FROM movies WHERE genre IS NOT NULL GROUP BY genre
UNION ALL
SELECT NULL, CAST(COUNT(*) AS BIGINT), CAST(greatest(1, ceil(COUNT(*) / 10.0)) AS BIGINT) FROM movies
