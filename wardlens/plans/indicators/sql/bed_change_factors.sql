-- uses: national_trends
WITH complete AS (
    FROM national_trends
    WHERE year IS NOT NULL AND COLUMNS('beds|cases|stay|occupancy') > 0
)
SELECT * EXCLUDE (weight), bed_change - cases_effect - stay_effect - occupancy_effect AS unexplained
FROM (
    SELECT
        publisher_id,
        a.year AS first_year,
        z.year AS last_year,
        z.beds - a.beds AS bed_change,
        if(bed_change = 0, a.beds, bed_change / ln(z.beds / a.beds)) AS weight,
        weight * ln(z.cases / a.cases) AS cases_effect,
        weight * ln(z.avg_length_of_stay_days / a.avg_length_of_stay_days) AS stay_effect,
        -weight * ln(z.bed_occupancy_pct / a.bed_occupancy_pct) AS occupancy_effect
    FROM (FROM complete QUALIFY year = min(year) OVER (PARTITION BY publisher_id)) AS a
    JOIN (FROM complete QUALIFY year = max(year) OVER (PARTITION BY publisher_id)) AS z
        USING (publisher_id)
    WHERE a.year < z.year
)
