-- uses: boundary_features
WITH areas AS (
    SELECT
        file_id,
        feature_index,
        try(json_transform_strict(
            if(geometry_type = 'Polygon', '[' || coordinates || ']', coordinates),
            '[[[["DOUBLE"]]]]'
        )) AS polygons
    FROM boundary_features
    WHERE geometry_type IN ('Polygon', 'MultiPolygon') AND NOT regexp_matches(coordinates, '["lt{]')
),
rings AS (
    SELECT file_id, feature_index, unnest(outlines) AS ring, generate_subscripts(outlines, 1) AS r
    FROM (SELECT *, [polygon[1] FOR polygon IN polygons IF len(polygon) > 0] AS outlines FROM areas)
    WHERE list_min([len(point) FOR point IN flatten(flatten(polygons))]) >= 2
)
SELECT
    file_id,
    feature_index,
    r::INT AS ring_index,
    generate_subscripts(ring, 1)::INT AS vertex_index,
    unnest(ring)[1] AS x,
    unnest(ring)[2] AS y
FROM rings
