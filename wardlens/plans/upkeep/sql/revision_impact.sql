-- uses: capacity_by_state stream_capacity_by_state
SELECT
    publisher_id,
    region,
    a.beds_per_100k AS rate_before,
    a.place AS place_before,
    z.beds_per_100k AS rate_after,
    z.place AS place_after
FROM capacity_by_state AS a
FULL JOIN stream_capacity_by_state AS z USING (publisher_id, region)
WHERE rate_before IS DISTINCT FROM rate_after OR place_before IS DISTINCT FROM place_after
