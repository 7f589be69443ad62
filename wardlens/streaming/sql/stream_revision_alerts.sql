-- uses: revision_history
SELECT
    revision_id, publisher_id, region, measure, year,
    max(value) FILTER (revision_id IS NULL) OVER cell AS stored_value,
    value AS new_value
FROM (FROM observations UNION ALL BY NAME FROM revision_history)
WINDOW cell AS (
    PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year
)
QUALIFY action = 'set' AND abs(new_value - stored_value) * 10 > abs(stored_value)
