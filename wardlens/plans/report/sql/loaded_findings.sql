-- What workbooks_to_report returns, given the decoded workbooks as the observations.
-- uses: trend_findings regional_findings
SELECT
    publisher_id, loaded_rows, flagged_rows, first_year, last_year,
    hospitals_pct_change, beds_pct_change, cases_pct_change, stay_last, occupancy_last,
    highest_state, lowest_state, disparity_ratio, national_mean, leanest_state, richest_state
FROM (
    SELECT publisher_id, count(*) AS loaded_rows, count(*) - count(value) AS flagged_rows
    FROM observations
    GROUP BY ALL
)
LEFT JOIN trend_findings USING (publisher_id)
LEFT JOIN regional_findings USING (publisher_id)
