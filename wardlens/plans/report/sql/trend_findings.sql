-- printf rounds a double by its exact binary value, halves to even.
-- uses: national_trends
SELECT
    publisher_id,
    a.year AS first_year,
    z.year AS last_year,
    try_cast(trunc(a.hospitals) AS BIGINT) AS hospitals_first,
    try_cast(trunc(z.hospitals) AS BIGINT) AS hospitals_last,
    if(a.hospitals = 0, 0, printf('%.1f', (z.hospitals - a.hospitals) / a.hospitals * 100)::DOUBLE)
        + 0 AS hospitals_pct_change,
    try_cast(trunc(a.beds) AS BIGINT) AS beds_first,
    try_cast(trunc(z.beds) AS BIGINT) AS beds_last,
    if(a.beds = 0, 0, printf('%.1f', (z.beds - a.beds) / a.beds * 100)::DOUBLE)
        + 0 AS beds_pct_change,
    try_cast(trunc(a.cases) AS BIGINT) AS cases_first,
    try_cast(trunc(z.cases) AS BIGINT) AS cases_last,
    if(a.cases = 0, 0, printf('%.1f', (z.cases - a.cases) / a.cases * 100)::DOUBLE)
        + 0 AS cases_pct_change,
    printf('%.1f', a.avg_length_of_stay_days)::DOUBLE + 0 AS stay_first,
    printf('%.1f', z.avg_length_of_stay_days)::DOUBLE + 0 AS stay_last,
    printf('%.1f', a.bed_occupancy_pct)::DOUBLE + 0 AS occupancy_first,
    printf('%.1f', z.bed_occupancy_pct)::DOUBLE + 0 AS occupancy_last
FROM (FROM national_trends QUALIFY year = min(year) OVER (PARTITION BY publisher_id)) AS a
JOIN (FROM national_trends QUALIFY year = max(year) OVER (PARTITION BY publisher_id)) AS z
    USING (publisher_id)
