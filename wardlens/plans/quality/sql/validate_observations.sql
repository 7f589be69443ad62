SELECT
    id,
    publisher_id,
    value,
    CASE
        WHEN measure_id IS NULL THEN 'unknown_measure'
        WHEN year IS NULL THEN 'no_year'
        WHEN o.unit = c.unit AND value < min_value THEN 'below_min'
        WHEN o.unit = c.unit AND value > max_value THEN 'above_max'
    END AS reason
FROM observations AS o
LEFT JOIN measure_catalog AS c USING (table_code, measure)
WHERE reason IS NOT NULL
