-- uses: rank_regions
SELECT
    publisher_id, table_code, dimension_1, dimension_2, measure, unit, year,
    count(*) AS regions,
    arg_min(region, place) AS highest_region,
    max(score) AS highest_score,
    arg_max(region, place) AS lowest_region,
    min(score) AS lowest_score,
    max(score) / nullif(min(score), 0) AS disparity_ratio,
    avg(score) AS mean_score
FROM rank_regions
GROUP BY ALL
