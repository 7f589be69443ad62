-- All rates of each group in ascending order: what approx_value_quantiles estimates from.
SELECT
    table_code, dimension_1, dimension_2, measure, year,
    list_sort(list(value * 1e5 / population)) AS rates
FROM observations
JOIN states USING (region)
WHERE unit = 'Anzahl' AND value IS NOT NULL AND population > 0
GROUP BY ALL
