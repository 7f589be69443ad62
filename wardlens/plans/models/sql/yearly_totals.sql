-- The figures for all hospitals in each known region and year, which the regressions learn from.
-- uses: pivot_measures
FROM pivot_measures
SEMI JOIN states USING (region)
WHERE dimension_1 = 'Krankenhäuser insgesamt'
