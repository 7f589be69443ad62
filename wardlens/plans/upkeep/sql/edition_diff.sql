-- uses: tidy_rows
WITH editions AS (
    SELECT
        publisher_id,
        list(DISTINCT edition ORDER BY edition DESC)[2] AS old_edition,
        max(edition) AS new_edition
    FROM tidy_rows
    GROUP BY publisher_id
    HAVING count(DISTINCT edition) > 1
)
SELECT
    publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
    old_edition,
    new_edition,
    CASE
        WHEN bool_and(edition = new_edition) THEN 'added'
        WHEN bool_and(edition = old_edition) THEN 'removed'
        ELSE 'restated'
    END AS change_kind,
    max(value) FILTER (edition = old_edition) AS old_value,
    max(value) FILTER (edition = new_edition) AS new_value
FROM tidy_rows
JOIN editions USING (publisher_id)
WHERE edition IN (old_edition, new_edition)
GROUP BY ALL
HAVING change_kind <> 'restated' OR old_value IS DISTINCT FROM new_value
