-- uses: header_positions
SELECT
    * EXCLUDE (header_cells, named_headers),
    (named_headers - list_count([
        region_pos, measure_pos, year_pos, unit_pos, value_pos, statistic_pos,
        dimension_1_pos, dimension_2_pos
    ]))::INT AS ignored_headers
FROM header_positions
WHERE starts_with(sheet, 'csv-23111-')
