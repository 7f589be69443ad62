-- uses: national_trends
SELECT
    publisher_id,
    year,
    series,
    min(year) OVER line AS base_year,
    value / nullif(arg_min(value, year) OVER line, 0) * 100 AS index_value
FROM (FROM national_trends WHERE COLUMNS(['year', 'hospitals', 'beds', 'cases']) IS NOT NULL)
    UNPIVOT (value FOR series IN (hospitals, beds, cases))
WINDOW line AS (PARTITION BY publisher_id, series)
