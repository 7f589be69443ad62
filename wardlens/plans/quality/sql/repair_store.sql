-- uses: region_label_repair measure_label_audit
WITH relabelled AS (
    SELECT
        id, publisher_id, table_code,
        coalesce(matched_region, region) AS region,
        dimension_1, dimension_2,
        coalesce(suggested_measure, measure) AS measure,
        unit, year, value, value_flag,
        matched_region IS NOT NULL OR suggested_measure IS NOT NULL AS repaired
    FROM observations
    LEFT JOIN region_label_repair USING (region)
    LEFT JOIN (FROM measure_label_audit WHERE distance <= 3)
        USING (publisher_id, table_code, measure)
)
SELECT o.* EXCLUDE (repaired), count(*) OVER cell AS copies, repaired
FROM relabelled AS o
JOIN measure_catalog AS c USING (table_code, measure)
WHERE year IS NOT NULL AND (o.unit = c.unit AND (value < min_value OR value > max_value)) IS NOT TRUE
WINDOW cell AS (
    PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, o.unit, year
)
QUALIFY row_number() OVER (cell ORDER BY value DESC NULLS LAST, id) = 1
