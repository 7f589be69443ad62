-- uses: parsed_rows
SELECT workbook_id, sheet, row_index, value, value_flag FROM parsed_rows
