-- printf rounds a double by its exact binary value, halves to even.
-- uses: cell_values
SELECT
    *,
    printf('%.1f', printf('%.1f', last_value)::DOUBLE - printf('%.1f', first_value)::DOUBLE)::DOUBLE
        + 0 AS absolute_change,
    if(first_value = 0, 0, printf('%.1f', (last_value - first_value) / first_value * 100)::DOUBLE)
        + 0 AS pct_change
FROM (
    SELECT
        publisher_id, table_code, region, dimension_1, dimension_2, measure, unit,
        min(year) AS first_year,
        max(year) AS last_year,
        arg_min_null(value, year) AS first_value,
        arg_max_null(value, year) AS last_value
    FROM cell_values
    WHERE year IS NOT NULL
    GROUP BY ALL
)
