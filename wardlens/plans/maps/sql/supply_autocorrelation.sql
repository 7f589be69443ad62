-- uses: capacity_by_state region_neighbours
WITH rated AS (
    SELECT
        publisher_id,
        region,
        count(*) OVER publisher AS regions,
        (beds_per_100k - avg(beds_per_100k) OVER publisher)
            / nullif(stddev_pop(beds_per_100k) OVER publisher, 0) AS z
    FROM capacity_by_state
    WHERE beds_per_100k IS NOT NULL
    WINDOW publisher AS (PARTITION BY publisher_id)
)
SELECT
    n.publisher_id,
    a.regions,
    count(*) // 2 AS borders,
    avg(a.z * b.z) AS morans_i,
    -1 / (a.regions - 1) AS expected_i
FROM region_neighbours AS n
JOIN rated AS a ON a.publisher_id = n.publisher_id AND a.region = n.region
JOIN rated AS b ON b.publisher_id = n.publisher_id AND b.region = n.neighbour
GROUP BY n.publisher_id, a.regions
