-- uses: capacity_by_state region_neighbours
WITH supplied AS (FROM capacity_by_state WHERE beds IS NOT NULL AND population > 0)
SELECT
    a.publisher_id,
    a.region,
    a.beds_per_100k,
    count(b.region) AS neighbours,
    sum(b.beds) * 1e5 / sum(b.population) AS neighbour_rate,
    (max(a.beds) + coalesce(sum(b.beds), 0)) * 1e5
        / (max(a.population) + coalesce(sum(b.population), 0)) AS pooled_rate
FROM supplied AS a
LEFT JOIN region_neighbours AS n ON n.publisher_id = a.publisher_id AND n.region = a.region
LEFT JOIN supplied AS b ON b.publisher_id = a.publisher_id AND b.region = n.neighbour
GROUP BY ALL
