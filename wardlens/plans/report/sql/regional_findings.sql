-- uses: capacity_by_state staffing_ranking
SELECT *
FROM (SELECT DISTINCT publisher_id FROM capacity_by_state)
LEFT JOIN (
    SELECT
        publisher_id,
        arg_min(name_en, place) AS highest_state,
        max(beds_per_100k) AS highest_value,
        arg_max(name_en, place) AS lowest_state,
        min(beds_per_100k) AS lowest_value,
        printf('%.2f', highest_value / nullif(lowest_value, 0))::DOUBLE + 0 AS disparity_ratio,
        printf('%.1f', sum(beds_per_100k::DECIMAL(38, 1))::VARCHAR::DOUBLE / count(*))::DOUBLE
            + 0 AS national_mean
    FROM capacity_by_state
    WHERE beds_per_100k IS NOT NULL
    GROUP BY publisher_id
) USING (publisher_id)
LEFT JOIN (
    SELECT
        publisher_id,
        arg_max(name_en, place) AS leanest_state,
        max(beds_per_nursing_fte) AS leanest_beds_per_nurse_fte,
        arg_min(name_en, place) AS richest_state,
        min(beds_per_nursing_fte) AS richest_beds_per_nurse_fte
    FROM staffing_ranking
    GROUP BY publisher_id
) USING (publisher_id)
