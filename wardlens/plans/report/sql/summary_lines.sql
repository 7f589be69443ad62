-- uses: trend_findings regional_findings
FROM (
    SELECT publisher_id, unnest([1, 2, 3, 4, 5]) AS line_no, unnest([
        printf('Hospitals %d-%d: %,d -> %,d (%.1f%%)',
            first_year, last_year, hospitals_first, hospitals_last, hospitals_pct_change),
        printf('Beds: %,d -> %,d (%.1f%%)', beds_first, beds_last, beds_pct_change),
        printf('Cases: %,d -> %,d (%.1f%%)', cases_first, cases_last, cases_pct_change),
        printf('Avg length of stay: %.1f -> %.1f days', stay_first, stay_last),
        printf('Beds per 100k spread: %s %.1f .. %s %.1f (%sx)',
            lowest_state, lowest_value, highest_state, highest_value, disparity_ratio::VARCHAR)
    ]) AS line
    FROM trend_findings
    FULL JOIN regional_findings USING (publisher_id)
)
WHERE line IS NOT NULL
