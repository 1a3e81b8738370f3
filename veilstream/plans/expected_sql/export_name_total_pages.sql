WITH totals AS (SELECT name, CAST(sum(number) AS BIGINT) AS total_people FROM name_counts GROUP BY name),
ranked AS (SELECT row_number() OVER (ORDER BY total_people DESC, name) AS ordinal, name, total_people FROM totals)
SELECT CAST((ordinal - 1) // 1000 + 1 AS BIGINT) AS page, ordinal, name, total_people
FROM ranked
