-- uses: capacity_by_state
SELECT
    publisher_id, region, name_en, beds, beds_per_100k,
    avg(beds_per_100k) OVER (PARTITION BY publisher_id) AS mean_rate,
    row_number() OVER (PARTITION BY publisher_id ORDER BY beds_per_100k, code, region) AS place
FROM capacity_by_state
WHERE beds_per_100k IS NOT NULL
