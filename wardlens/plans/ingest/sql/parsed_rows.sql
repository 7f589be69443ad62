-- The rows below a header that has a value column, with value, flag and year.
-- uses: trimmed_sheet_rows header_positions
SELECT
    *,
    coalesce(texts[value_pos], '') AS value_text,
    coalesce(texts[year_pos], '') AS year_text,
    coalesce(texts[region_pos], '') AS region,
    replace(replace(value_text, '.', ''), ',', '.') AS plain,
    CASE
        WHEN cells[value_pos].num IS NOT NULL THEN NULL
        WHEN value_text = '' THEN 'missing'
        WHEN value_text = '-' THEN 'nil'
        WHEN value_text = '.' THEN 'unknown'
        WHEN value_text = '...' THEN 'not_available'
        WHEN value_text = 'x' THEN 'not_applicable'
        WHEN value_text = '/' THEN 'not_publishable'
        WHEN regexp_full_match(plain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(plain AS DOUBLE)) THEN NULL
        ELSE 'unparsed'
    END AS value_flag,
    if(value_flag IS NULL, coalesce(cells[value_pos].num, try_cast(plain AS DOUBLE)), NULL)
        AS value,
    if(regexp_full_match(year_text, '[0-9]+'), try_cast(year_text AS INT), NULL) AS year,
    starts_with(sheet, 'csv-23111-') AND region_pos IS NOT NULL AS loadable
FROM trimmed_sheet_rows
JOIN header_positions USING (workbook_id, sheet)
WHERE row_index > 1 AND value_pos IS NOT NULL
