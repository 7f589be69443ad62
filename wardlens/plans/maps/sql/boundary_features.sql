-- The features of every valid boundary file.
SELECT
    file_id,
    feature_index::INT AS feature_index,
    publisher_id,
    feature ->> '$.properties.name' AS name,
    feature ->> '$.geometry.type' AS geometry_type,
    feature ->> '$.geometry.coordinates' AS coordinates
FROM (
    SELECT *, unnest(features) AS feature, generate_subscripts(features, 1) AS feature_index
    FROM (
        SELECT *, json_extract(try_cast(content AS JSON), '$.features[*]') AS features
        FROM boundary_files
    )
)
