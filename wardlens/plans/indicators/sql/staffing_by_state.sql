-- uses: bed_figures staff_figures
SELECT
    publisher_id, region, code, name_en, fte_total, fte_physicians, fte_nursing, beds,
    round(fte_nursing / nullif(beds, 0) * 1000) / 1000 + 0 AS nursing_fte_per_bed,
    round(beds / nullif(fte_nursing, 0) * 100) / 100 + 0 AS beds_per_nursing_fte,
    row_number() OVER (
        PARTITION BY publisher_id ORDER BY nursing_fte_per_bed DESC NULLS LAST, code, region
    ) AS place
FROM staff_figures
JOIN bed_figures USING (publisher_id, region, dimension_1, year)
JOIN states USING (region)
WHERE year = 2023 AND dimension_1 = 'Krankenhäuser insgesamt'
