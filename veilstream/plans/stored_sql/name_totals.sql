-- Total people per name over all years, states and genders, most common first.
SELECT name, CAST(SUM(number) AS BIGINT) AS total_people
FROM name_counts
GROUP BY name
ORDER BY total_people DESC, name
