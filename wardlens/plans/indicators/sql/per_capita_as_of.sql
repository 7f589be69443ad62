-- uses: yearly_beds
SELECT
    b.*,
    population,
    as_of AS population_as_of,
    round(beds * 1e5 / population * 10) / 10 + 0 AS beds_per_100k
FROM yearly_beds AS b
LEFT JOIN region_register AS r ON r.region = b.region AND population > 0 AND year(as_of) <= b.year
QUALIFY row_number() OVER (
    PARTITION BY publisher_id, b.region, b.year ORDER BY as_of DESC, entry_id DESC
) = 1
