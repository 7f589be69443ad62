-- uses: known_values
WITH years AS (
    SELECT
        *,
        max(value) FILTER (unit = 'Anzahl')
            OVER (figure RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_value,
        max(value) FILTER (unit = 'Veränderung in Prozent')
            OVER (figure RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS published_pct
    FROM known_values
    WINDOW figure AS (
        PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure
        ORDER BY year::BIGINT
    )
)
SELECT
    * EXCLUDE (unit, published_pct),
    if(previous_value = 0, 0,
        printf('%.1f', (value - previous_value) / previous_value * 100)::DOUBLE)
        + 0 AS change_pct,
    published_pct,
    abs(change_pct - published_pct) < 0.15 AS agrees
FROM years
WHERE unit = 'Anzahl' AND previous_value IS NOT NULL
