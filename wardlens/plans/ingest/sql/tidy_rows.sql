-- Loadable rows that name a region, as numbered observations with their edition.
-- uses: parsed_rows
SELECT
    row_number() OVER (ORDER BY workbook_id, sheet_index, sheet, row_index) AS id,
    workbook_id,
    publisher_id,
    edition,
    replace(sheet, 'csv-', '') AS table_code,
    coalesce(texts[statistic_pos], '') AS statistic,
    region,
    nullif(texts[dimension_1_pos], '') AS dimension_1,
    nullif(texts[dimension_2_pos], '') AS dimension_2,
    coalesce(texts[measure_pos], '') AS measure,
    year,
    if(unit_pos IS NULL, NULL, coalesce(texts[unit_pos], '')) AS unit,
    value,
    value_flag
FROM parsed_rows
WHERE loadable AND region <> ''
