-- uses: boundary_features metric_values
SELECT file_id, feature_index, metric, publisher_id, coalesce(name_en, name) AS display_name, value
FROM boundary_features
JOIN (SELECT DISTINCT publisher_id, metric FROM metric_values) USING (publisher_id)
LEFT JOIN (SELECT publisher_id, metric, region AS name, value FROM metric_values)
    USING (publisher_id, metric, name)
LEFT JOIN (SELECT publisher_id, region AS name, name_en FROM capacity_by_state)
    USING (publisher_id, name)
