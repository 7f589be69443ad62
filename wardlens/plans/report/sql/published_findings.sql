-- uses: trend_findings regional_findings
SELECT
    publisher_id,
    entry[1] AS section,
    entry[2] AS field,
    entry[3]::DOUBLE AS number_value,
    entry[4]::VARCHAR AS text_value
FROM (
    SELECT publisher_id, unnest([
        ('period', 'first_year', first_year, NULL),
        ('period', 'last_year', last_year, NULL),
        ('hospitals', 'first', hospitals_first, NULL),
        ('hospitals', 'last', hospitals_last, NULL),
        ('hospitals', 'pct_change', hospitals_pct_change, NULL),
        ('beds', 'first', beds_first, NULL),
        ('beds', 'last', beds_last, NULL),
        ('beds', 'pct_change', beds_pct_change, NULL),
        ('cases', 'first', cases_first, NULL),
        ('cases', 'last', cases_last, NULL),
        ('cases', 'pct_change', cases_pct_change, NULL),
        ('avg_length_of_stay_days', 'first', stay_first, NULL),
        ('avg_length_of_stay_days', 'last', stay_last, NULL),
        ('bed_occupancy_pct', 'first', occupancy_first, NULL),
        ('bed_occupancy_pct', 'last', occupancy_last, NULL),
        ('beds_per_100k_2023', 'highest_state', NULL, highest_state),
        ('beds_per_100k_2023', 'highest_value', highest_value, NULL),
        ('beds_per_100k_2023', 'lowest_state', NULL, lowest_state),
        ('beds_per_100k_2023', 'lowest_value', lowest_value, NULL),
        ('beds_per_100k_2023', 'disparity_ratio', disparity_ratio, NULL),
        ('beds_per_100k_2023', 'national_mean', national_mean, NULL),
        ('nursing_staffing_2023', 'leanest_state', NULL, leanest_state),
        ('nursing_staffing_2023', 'leanest_beds_per_nurse_fte', leanest_beds_per_nurse_fte, NULL),
        ('nursing_staffing_2023', 'richest_state', NULL, richest_state),
        ('nursing_staffing_2023', 'richest_beds_per_nurse_fte', richest_beds_per_nurse_fte, NULL)
    ]) AS entry
    FROM trend_findings
    FULL JOIN regional_findings USING (publisher_id)
)
