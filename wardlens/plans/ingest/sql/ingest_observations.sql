-- uses: tidy_rows
SELECT * EXCLUDE (edition) FROM tidy_rows
