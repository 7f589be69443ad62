SELECT
    revision_id,
    publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
    action, value, value_flag,
    row_number() OVER cell AS version,
    issued_at AS valid_from,
    lead(issued_at) OVER cell AS valid_to,
    valid_to IS NULL AND action = 'set' AS is_current
FROM (SELECT DISTINCT * FROM revisions)
WHERE action IN ('set', 'withdraw')
  AND COLUMNS(['table_code', 'region', 'measure', 'issued_at']) IS NOT NULL
WINDOW cell AS (
    PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year
    ORDER BY issued_at, revision_id
)
