-- uses: exterior_rings
SELECT
    file_id, feature_index, code, ring_index,
    count(*) AS vertex_count,
    avg(x) AS label_x,
    avg(y) AS label_y
FROM exterior_rings
JOIN boundary_features USING (file_id, feature_index)
JOIN states ON name = region
GROUP BY file_id, feature_index, code, ring_index
QUALIFY row_number() OVER (
    PARTITION BY file_id, feature_index ORDER BY count(*) DESC, ring_index
) = 1
