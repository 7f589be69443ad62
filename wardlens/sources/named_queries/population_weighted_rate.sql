-- One measure per 100,000 inhabitants over all regions that report it, by publisher and year.
-- Parameters: table_code, dimension_1, measure.
WITH regional AS (
    SELECT publisher_id, year, region, max(value) AS value
    FROM observations
    WHERE table_code = :table_code
      AND dimension_1 = :dimension_1
      AND measure = :measure
      AND year IS NOT NULL
      AND value IS NOT NULL
    GROUP BY publisher_id, year, region
)
SELECT
    publisher_id,
    year,
    count(*) AS regions,
    sum(value) AS total,
    sum(population) AS population,
    sum(value) * 1e5 / sum(population) AS per_100k
FROM regional
JOIN states USING (region)
WHERE population > 0
GROUP BY publisher_id, year
