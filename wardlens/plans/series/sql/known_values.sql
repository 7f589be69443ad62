-- The years of each series that have a value.
-- uses: cell_values
FROM cell_values WHERE year IS NOT NULL AND value IS NOT NULL
