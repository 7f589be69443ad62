-- uses: national_trends
SELECT
    *,
    CASE
        WHEN published IS NULL OR implied IS NULL THEN 'incomplete'
        WHEN abs(implied - published) <= abs(published) * 0.005 + 0.05 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM (
    SELECT
        publisher_id,
        year,
        unnest(['avg_length_of_stay_days', 'bed_occupancy_pct']) AS indicator,
        unnest([avg_length_of_stay_days, bed_occupancy_pct]) AS published,
        unnest([bed_days / nullif(cases, 0), bed_days * 100 / nullif(beds * 365, 0)]) AS implied
    FROM national_trends
    LEFT JOIN (
        SELECT publisher_id, year, max(value) AS bed_days
        FROM observations
        WHERE table_code = '23111-01'
          AND region = 'Deutschland'
          AND measure = 'Belegte Bettentage im Berichtsjahr'
          AND unit IN ('Anzahl', 'in Tagen', 'in Prozent')
        GROUP BY ALL
    ) USING (publisher_id, year)
    WHERE year IS NOT NULL
)
