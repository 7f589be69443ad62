-- uses: tidy_rows
WITH both_sides AS (
    SELECT publisher_id, table_code, year, value, false AS is_new FROM observations
    UNION ALL
    SELECT publisher_id, table_code, year, value, true
    FROM tidy_rows
    QUALIFY edition = max(edition) OVER (PARTITION BY publisher_id)
)
SELECT
    publisher_id, table_code, year,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'replaced' ELSE 'kept' END
        AS outcome,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    count(value) FILTER (stays) AS numeric_after,
    max(value) FILTER (stays) AS max_after
FROM (
    SELECT *, is_new = bool_or(is_new) OVER (PARTITION BY publisher_id, table_code, year) AS stays
    FROM both_sides
)
GROUP BY ALL
