-- The largest value of each dated cell in the store and its archive.
SELECT publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
    max(value) AS value
FROM (FROM observations UNION ALL BY NAME FROM archive_observations)
WHERE year IS NOT NULL
GROUP BY ALL
