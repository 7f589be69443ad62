-- uses: capacity_by_state label_point map_extent
SELECT
    file_id, feature_index, publisher_id, states.code, value,
    CASE
        WHEN value IS NULL THEN NULL
        WHEN low = high THEN 0
        ELSE (value - low) / (high - low)
    END AS shade,
    coalesce(vertices, 0) AS vertex_count,
    label_x, label_y, x_min, x_max, y_min, y_max, aspect
FROM boundary_features
JOIN (
    SELECT publisher_id, min(beds_per_100k) AS low, max(beds_per_100k) AS high
    FROM capacity_by_state
    WHERE beds_per_100k IS NOT NULL
    GROUP BY ALL
) USING (publisher_id)
LEFT JOIN (SELECT publisher_id, region AS name, beds_per_100k AS value FROM capacity_by_state)
    USING (publisher_id, name)
LEFT JOIN (SELECT file_id, feature_index, count(*) AS vertices FROM exterior_rings GROUP BY ALL)
    USING (file_id, feature_index)
LEFT JOIN label_point USING (file_id, feature_index)
LEFT JOIN map_extent USING (publisher_id)
LEFT JOIN states ON name = region
