-- uses: national_trends
SELECT
    publisher_id,
    year,
    avg_length_of_stay_days AS stay_days,
    1.15 * max(avg_length_of_stay_days) OVER (PARTITION BY publisher_id) AS axis_max
FROM national_trends
WHERE year IS NOT NULL AND avg_length_of_stay_days IS NOT NULL
