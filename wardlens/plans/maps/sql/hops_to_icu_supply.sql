-- uses: capacity_by_state region_neighbours
WITH RECURSIVE reached (publisher_id, region, hops, nearest_region)
USING KEY (publisher_id, region) AS (
    SELECT publisher_id, region, 0, region FROM capacity_by_state WHERE icu_beds_per_100k >= 50
    UNION ALL
    SELECT n.publisher_id, n.neighbour, min(r.hops) + 1, min(r.nearest_region)
    FROM reached AS r
    JOIN region_neighbours AS n ON n.publisher_id = r.publisher_id AND n.region = r.region
    ANTI JOIN recurring.reached AS seen
        ON seen.publisher_id = n.publisher_id AND seen.region = n.neighbour
    GROUP BY ALL
)
SELECT publisher_id, region, hops, nearest_region
FROM capacity_by_state
LEFT JOIN reached USING (publisher_id, region)
