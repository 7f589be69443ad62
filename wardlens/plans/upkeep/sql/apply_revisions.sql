-- uses: revision_history
WITH merged AS (
    SELECT
        if(revision_id IS NULL, id, min(id) OVER cell) AS id,
        revision_id,
        publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year,
        value, value_flag
    FROM (FROM observations UNION ALL BY NAME FROM revision_history)
    WINDOW cell AS (
        PARTITION BY publisher_id, table_code, region, dimension_1, dimension_2, measure, unit, year
    )
    QUALIFY is_current OR count(revision_id) OVER cell = 0
)
SELECT * REPLACE (
    coalesce(
        id,
        (SELECT coalesce(max(id), 0) FROM observations)
        + row_number() OVER (PARTITION BY id IS NULL ORDER BY revision_id)
    ) AS id
)
FROM merged
