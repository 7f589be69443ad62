-- uses: published_findings trend_dataset stay_length_dataset capacity_ranking choropleth_dataset
SELECT
    publisher_id,
    output_name,
    count(*) AS row_count,
    count(headline) AS filled_count,
    max(headline) AS top_value
FROM (
    SELECT publisher_id, 'national_trends' AS output_name, beds AS headline FROM national_trends
    UNION ALL SELECT publisher_id, 'capacity_by_state', beds_per_100k FROM capacity_by_state
    UNION ALL SELECT publisher_id, 'staffing_by_state', nursing_fte_per_bed FROM staffing_by_state
    UNION ALL SELECT publisher_id, 'findings', number_value FROM published_findings
    UNION ALL SELECT publisher_id, 'trend_dataset', index_value FROM trend_dataset
    UNION ALL SELECT publisher_id, 'stay_length_dataset', axis_max FROM stay_length_dataset
    UNION ALL SELECT publisher_id, 'capacity_ranking', mean_rate FROM capacity_ranking
    UNION ALL SELECT publisher_id, 'staffing_ranking', median_ratio FROM staffing_ranking
    UNION ALL SELECT publisher_id, 'choropleth_dataset', shade FROM choropleth_dataset
)
GROUP BY ALL
