-- uses: staffing_by_state
SELECT
    publisher_id, region, name_en, beds, fte_nursing, beds_per_nursing_fte,
    median(beds_per_nursing_fte) OVER (PARTITION BY publisher_id) AS median_ratio,
    beds_per_nursing_fte >= median_ratio AS lean,
    row_number() OVER (
        PARTITION BY publisher_id ORDER BY beds_per_nursing_fte, code, region
    ) AS place
FROM staffing_by_state
WHERE beds_per_nursing_fte IS NOT NULL
