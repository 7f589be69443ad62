-- uses: capacity_by_state region_neighbours
WITH RECURSIVE short AS (
    FROM capacity_by_state
    QUALIFY beds_per_100k < median(beds_per_100k) OVER (PARTITION BY publisher_id)
),
reach AS (
    SELECT publisher_id, region, region AS member, population FROM short
    UNION
    SELECT r.publisher_id, r.region, s.region, s.population
    FROM reach AS r
    JOIN region_neighbours AS n ON n.publisher_id = r.publisher_id AND n.region = r.member
    JOIN short AS s ON s.publisher_id = r.publisher_id AND s.region = n.neighbour
)
SELECT
    publisher_id,
    region,
    min(member) AS cluster_region,
    count(*) AS cluster_size,
    sum(population)::BIGINT AS cluster_population
FROM reach
GROUP BY ALL
