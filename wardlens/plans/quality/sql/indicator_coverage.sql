SELECT
    p.publisher_id,
    measure_id,
    count(id) AS all_rows,
    count(value) AS numeric_rows,
    count(DISTINCT region) FILTER (value IS NOT NULL) AS regions,
    CASE WHEN all_rows = 0 THEN 'absent' WHEN numeric_rows = 0 THEN 'all_flagged' ELSE 'present' END
        AS status
FROM (SELECT DISTINCT publisher_id FROM observations) AS p
CROSS JOIN measure_catalog AS c
LEFT JOIN (FROM observations WHERE year = 2023) AS o
    ON o.publisher_id = p.publisher_id AND o.table_code = c.table_code AND o.measure = c.measure
GROUP BY p.publisher_id, measure_id
