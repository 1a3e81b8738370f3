WITH totals AS (SELECT name, CAST(sum(number) AS BIGINT) AS total_people FROM name_counts GROUP BY name)
SELECT row_number() OVER (ORDER BY total_people DESC, name) AS ordinal, name, total_people
FROM totals
