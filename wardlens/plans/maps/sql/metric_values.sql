-- The three map metrics in long form, null values included.
-- uses: capacity_by_state staffing_by_state
SELECT publisher_id, 'beds_per_100k' AS metric, region, code, name_en, beds_per_100k AS value
FROM capacity_by_state
UNION ALL
SELECT publisher_id, 'icu_beds_per_100k', region, code, name_en, icu_beds_per_100k
FROM capacity_by_state
UNION ALL
SELECT publisher_id, 'beds_per_nursing_fte', region, code, name_en, beds_per_nursing_fte
FROM staffing_by_state
