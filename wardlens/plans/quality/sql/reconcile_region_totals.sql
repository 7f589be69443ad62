-- uses: cell_values
SELECT
    publisher_id, table_code, dimension_1, dimension_2, measure, year,
    max(value) FILTER (region = 'Deutschland') AS total_value,
    sum(value) FILTER (region <> 'Deutschland') AS region_sum,
    count(*) - 1 AS regions,
    count(*) FILTER (region <> 'Deutschland' AND value IS NULL) AS null_regions,
    CASE
        WHEN total_value IS NULL OR null_regions > 0 THEN 'incomplete'
        WHEN abs(region_sum - total_value) <= abs(total_value) / 1e6 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM cell_values
WHERE unit = 'Anzahl' AND (region = 'Deutschland' OR region IN (SELECT region FROM states))
GROUP BY publisher_id, table_code, dimension_1, dimension_2, measure, year
HAVING bool_or(region = 'Deutschland') AND count(*) > 1
