-- uses: parsed_rows
SELECT workbook_id, sheet, row_index, 'blank_region' AS issue, NULL::VARCHAR AS cell_text
FROM parsed_rows WHERE loadable AND region = ''
UNION ALL
SELECT workbook_id, sheet, row_index, 'short_row', NULL
FROM parsed_rows WHERE loadable AND region <> '' AND len(cells) < header_cells
UNION ALL
SELECT workbook_id, sheet, row_index, 'bad_year', year_text
FROM parsed_rows WHERE loadable AND region <> '' AND year_text <> '' AND year IS NULL
UNION ALL
SELECT workbook_id, sheet, row_index, 'unparsed_value', value_text
FROM parsed_rows WHERE loadable AND region <> '' AND value_flag = 'unparsed'
