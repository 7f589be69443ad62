-- uses: bed_figures
SELECT
    publisher_id, region, code, name_en, population, beds, icu_beds, utilization_pct,
    round(beds * 1e5 / nullif(population, 0) * 10) / 10 + 0 AS beds_per_100k,
    round(icu_beds * 1e5 / nullif(population, 0) * 10) / 10 + 0 AS icu_beds_per_100k,
    row_number() OVER (
        PARTITION BY publisher_id ORDER BY beds_per_100k DESC NULLS LAST, code, region
    ) AS place
FROM bed_figures
JOIN states USING (region)
WHERE year = 2023 AND dimension_1 = 'Krankenhäuser insgesamt'
