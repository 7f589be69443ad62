-- uses: cell_values known_values
WITH spans AS (
    SELECT
        * RENAME (year AS from_year),
        lead(year) OVER series AS to_year,
        lead(value) OVER series AS to_value
    FROM known_values
    WINDOW series AS (
        PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit
        ORDER BY year
    )
),
gaps AS (
    SELECT *, unnest(range(from_year + 1, to_year))::INT AS year
    FROM spans
    WHERE to_year::BIGINT - from_year <= 5
)
SELECT
    publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
    from_year,
    to_year,
    value + (to_value - value) * (year - from_year) / (to_year - from_year) AS estimate,
    if(EXISTS (
        FROM cell_values AS c
        WHERE c.publisher_id = g.publisher_id
          AND c.table_code = g.table_code
          AND c.region = g.region
          AND c.dimension_1 IS NOT DISTINCT FROM g.dimension_1
          AND c.dimension_2 IS NOT DISTINCT FROM g.dimension_2
          AND c.measure = g.measure
          AND c.unit IS NOT DISTINCT FROM g.unit
          AND c.year = g.year
    ), 'flagged', 'absent') AS gap_kind
FROM gaps AS g
