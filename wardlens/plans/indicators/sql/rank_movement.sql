-- uses: yearly_beds
WITH placed AS (
    SELECT
        publisher_id, region, year,
        round(beds * 1e5 / population * 10) / 10 + 0 AS beds_per_100k,
        row_number() OVER (
            PARTITION BY publisher_id, year ORDER BY beds_per_100k DESC, code, region
        ) AS place
    FROM yearly_beds
    JOIN states USING (region)
    WHERE population > 0
)
SELECT a.*, b.place AS previous_place, b.place - a.place AS climbed
FROM placed AS a
LEFT JOIN placed AS b
    ON a.publisher_id = b.publisher_id AND a.region = b.region AND a.year = b.year::BIGINT + 1
