-- The beds of all hospitals per region label and year.
-- uses: bed_figures
SELECT publisher_id, region, year, beds
FROM bed_figures
WHERE dimension_1 = 'Krankenhäuser insgesamt' AND year IS NOT NULL AND beds IS NOT NULL
