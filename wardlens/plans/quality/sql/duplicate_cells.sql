SELECT
    publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
    count(*) AS copies,
    count(*) - count(value) AS null_copies,
    min(value) AS min_value,
    max(value) AS max_value,
    min(id) AS first_id,
    max(id) AS last_id,
    count(DISTINCT (value, value_flag)) > 1 AS conflict
FROM observations
GROUP BY ALL
HAVING count(*) > 1
