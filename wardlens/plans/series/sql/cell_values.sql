-- The largest value of each cell.
SELECT publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
    max(value) AS value
FROM observations
GROUP BY ALL
