-- uses: apply_revisions
WITH revised AS (
    SELECT
        publisher_id,
        region,
        max(value) FILTER (measure = 'Aufgestellte Betten insgesamt') AS beds,
        max(value) FILTER (measure = 'Aufgestellte Betten darunter Intensivbetten') AS icu_beds,
        max(value) FILTER (measure = 'Nutzungsgrad der Betten insgesamt') AS utilization_pct
    FROM apply_revisions
    WHERE table_code = '23111-09' AND year = 2023 AND dimension_1 = 'Krankenhäuser insgesamt'
    GROUP BY ALL
)
SELECT
    publisher_id, region, code, name_en, population, beds, icu_beds, utilization_pct,
    round(beds * 1e5 / nullif(population, 0) * 10) / 10 + 0 AS beds_per_100k,
    round(icu_beds * 1e5 / nullif(population, 0) * 10) / 10 + 0 AS icu_beds_per_100k,
    row_number() OVER (
        PARTITION BY publisher_id ORDER BY beds_per_100k DESC NULLS LAST, code, region
    ) AS place
FROM revised
JOIN states USING (region)
