-- uses: known_values
SELECT
    *,
    value / median_value AS ratio,
    if(value > 5 * median_value, 'high', 'low') AS direction
FROM (
    SELECT *, median(value) OVER series AS median_value
    FROM known_values
    WHERE unit IN ('Anzahl', 'in Tagen', 'in Prozent')
    WINDOW series AS (
        PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit
    )
    QUALIFY count(*) OVER series >= 5
)
WHERE median_value > 0 AND (value > 5 * median_value OR value * 5 < median_value)
