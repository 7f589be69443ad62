-- uses: revision_history
SELECT
    publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
    revision_id, value, value_flag,
    valid_from AS issued_at
FROM revision_history
WHERE is_current
