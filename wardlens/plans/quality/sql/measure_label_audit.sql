-- DuckDB counts edits in bytes, so both labels are first respelled with one byte per character.
WITH unknown_labels AS (
    SELECT publisher_id, table_code, measure, count(*) AS observation_rows
    FROM observations
    ANTI JOIN measure_catalog USING (table_code, measure)
    GROUP BY ALL
),
compared AS (
    SELECT
        u.*,
        c.measure AS suggested_measure,
        measure_id,
        levenshtein(
            array_to_string([chr(1 + instr(c.measure, u.measure[i])::INT)
                FOR i IN range(1, length(u.measure) + 1)], ''),
            array_to_string([chr(1 + instr(c.measure, c.measure[i])::INT)
                FOR i IN range(1, length(c.measure) + 1)], '')
        )::INT AS distance
    FROM unknown_labels AS u
    LEFT JOIN measure_catalog AS c USING (table_code)
)
SELECT * EXCLUDE (measure_id)
FROM compared
QUALIFY row_number() OVER (
    PARTITION BY publisher_id, table_code, measure ORDER BY distance, measure_id
) = 1
