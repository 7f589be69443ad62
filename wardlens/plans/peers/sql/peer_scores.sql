-- Each populated region's score, with its place in its peer group and the group's statistics.
-- uses: cell_values
SELECT
    publisher_id, table_code, dimension_1, dimension_2, measure, unit, year,
    region,
    score,
    row_number() OVER (peers ORDER BY score DESC NULLS LAST, code, region) AS place,
    count(score) OVER peers AS regions,
    median(score) OVER peers AS median_score,
    min(score) OVER peers AS low,
    max(score) OVER peers AS high
FROM (
    SELECT *, if(unit = 'Anzahl', value * 1e5 / population, value) AS score
    FROM cell_values
    JOIN states USING (region)
    WHERE population > 0
)
WINDOW peers AS (
    PARTITION BY publisher_id, table_code, dimension_1, dimension_2, measure, unit, year
)
