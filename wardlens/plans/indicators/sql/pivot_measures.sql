-- uses: bed_figures staff_figures
SELECT publisher_id, region, dimension_1, year, max(COLUMNS('beds|utilization|fte'))
FROM (FROM bed_figures UNION ALL BY NAME FROM staff_figures)
GROUP BY ALL
