-- The consolidated store, given the observations of the workbooks as the table `delivered`.
-- uses: revision_history
WITH candidates AS (
    SELECT *, 'store' AS source, id AS source_id FROM observations
    UNION ALL BY NAME
    SELECT d.*, edition, received_at, 'workbook' AS source, workbook_id AS source_id
    FROM delivered AS d JOIN workbooks USING (workbook_id)
), bases AS (
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year
        ORDER BY edition DESC, received_at DESC, workbook_id DESC, value DESC NULLS LAST, id
    ) = 1
), judged AS (
    SELECT
        *,
        max(revision_id) OVER cell AS winner,
        (max(issued_at) OVER cell < max(received_at) OVER cell) IS TRUE AS is_stale
    FROM (
        FROM bases
        UNION ALL BY NAME
        SELECT *, valid_from AS issued_at, 'revision' AS source, revision_id AS source_id
        FROM revision_history WHERE valid_to IS NULL
    )
    WINDOW cell AS (
        PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year
    )
)
SELECT publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
    value, value_flag, source, source_id, if(is_stale, winner, NULL) AS stale_revision_id
FROM judged
WHERE if(winner IS NULL OR is_stale, source != 'revision', action = 'set')
