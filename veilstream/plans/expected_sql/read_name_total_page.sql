WITH totals AS (SELECT name, CAST(sum(number) AS BIGINT) AS total_people FROM name_counts GROUP BY name),
ranked AS (SELECT row_number() OVER (ORDER BY total_people DESC, name) AS ordinal, name, total_people FROM totals)
SELECT ordinal, name, total_people, (SELECT count(*) FROM ranked) > 30 AS has_next
FROM ranked
WHERE ordinal BETWEEN 21 AND 30
