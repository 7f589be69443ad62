-- uses: exterior_rings
WITH edges AS (
    SELECT DISTINCT
        publisher_id,
        region,
        list_sort([[x, y], coalesce(lead([x, y]) OVER ring, first([x, y]) OVER ring)]) AS edge
    FROM exterior_rings
    JOIN boundary_features USING (file_id, feature_index)
    JOIN states ON name = region
    WINDOW ring AS (PARTITION BY file_id, feature_index, ring_index ORDER BY vertex_index)
)
SELECT publisher_id, a.region, b.region AS neighbour, count(*) AS shared_edges
FROM edges AS a
JOIN edges AS b USING (publisher_id, edge)
WHERE a.region <> b.region AND edge[1] <> edge[2]
GROUP BY ALL
