-- uses: known_values
SELECT
    *,
    min(year) OVER series AS base_year,
    value / nullif(arg_min(value, year) OVER series, 0) * 100 AS index_value
FROM known_values
WINDOW series AS (
    PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit
)
