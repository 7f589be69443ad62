-- uses: known_values
SELECT
    publisher_id, table_code, region, dimension_1, dimension_2, measure, unit,
    count(*) AS points,
    try_cast(max(year)::BIGINT + 1 AS INT) AS forecast_year,
    regr_intercept(value, year) + regr_slope(value, year) * max(year) AS fitted_last,
    fitted_last + regr_slope(value, year) AS forecast
FROM known_values
WHERE unit IN ('Anzahl', 'in Tagen', 'in Prozent')
GROUP BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit
HAVING count(*) >= 5
