-- uses: trend_findings
SELECT
    publisher_id,
    tile[1] AS label,
    replace(tile[2], '-0.0', '0.0') AS value_text,
    replace(tile[3], '-0.0', '0.0') AS delta_text
FROM (
    SELECT publisher_id, unnest([
        ('Hospitals', printf('%,d', hospitals_last), printf('%.1f%%', hospitals_pct_change)),
        ('Beds', printf('%,d', beds_last), printf('%.1f%%', beds_pct_change)),
        ('Inpatient cases', printf('%.1f M', cases_last / 1e6), printf('%.1f%%', cases_pct_change)),
        ('Avg length of stay', printf('%.1f d', stay_last),
            printf('%.1f d', stay_last - stay_first)),
        ('Bed occupancy', printf('%.1f%%', occupancy_last),
            printf('%.1f pp', occupancy_last - occupancy_first))
    ]) AS tile
    FROM trend_findings
)
