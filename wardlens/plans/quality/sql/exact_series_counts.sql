-- The true counts that approx_series_counts estimates.
SELECT
    CASE grouping(table_code, year) WHEN 0 THEN 'year' WHEN 1 THEN 'table' ELSE 'all' END AS scope,
    table_code,
    year,
    count(*) AS row_count,
    count(DISTINCT (publisher_id, table_code, region, dimension_1, dimension_2, measure, unit))
        AS series,
    count(DISTINCT region) AS regions
FROM observations
GROUP BY ROLLUP (table_code, year)
