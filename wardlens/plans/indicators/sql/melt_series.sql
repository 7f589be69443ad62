-- uses: national_trends
FROM national_trends UNPIVOT INCLUDE NULLS (
    value FOR series IN (hospitals, beds, cases, avg_length_of_stay_days, bed_occupancy_pct)
)
