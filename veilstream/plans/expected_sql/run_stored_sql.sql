SELECT name, CAST(sum(number) AS BIGINT) AS total_people FROM name_counts GROUP BY name
