-- uses: capacity_by_state exterior_rings
SELECT
    publisher_id,
    region,
    coalesce(features, 0) AS outlines,
    beds_per_100k,
    CASE
        WHEN outlines = 0 THEN 'no_outline'
        WHEN beds_per_100k IS NULL THEN 'no_rate'
        WHEN outlines > 1 THEN 'repeated_outline'
        ELSE 'shaded'
    END AS status
FROM capacity_by_state
FULL JOIN (
    SELECT publisher_id, name AS region, count(*) AS features
    FROM boundary_features
    SEMI JOIN exterior_rings USING (file_id, feature_index)
    WHERE name IS NOT NULL
    GROUP BY ALL
) USING (publisher_id, region)
