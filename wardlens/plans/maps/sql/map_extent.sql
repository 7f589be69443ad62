-- uses: exterior_rings
SELECT
    publisher_id,
    min(x) - 0.3 AS x_min,
    max(x) + 0.3 AS x_max,
    min(y) - 0.3 AS y_min,
    max(y) + 0.3 AS y_max,
    1 / greatest(0.1, abs(cos(radians((min(y) + max(y)) / 2)))) AS aspect
FROM exterior_rings
JOIN boundary_features USING (file_id, feature_index)
GROUP BY publisher_id
