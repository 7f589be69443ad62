-- uses: header_positions parsed_rows
SELECT
    workbook_id,
    sheet,
    CASE
        WHEN NOT starts_with(sheet, 'csv-23111-') THEN 'not_data'
        WHEN coalesce(named_headers, 0) = 0 THEN 'no_header'
        WHEN region_pos IS NULL THEN 'no_region'
        WHEN value_pos IS NULL THEN 'no_value'
        ELSE 'loaded'
    END AS status,
    if(status = 'not_data', NULL, replace(sheet, 'csv-', '')) AS table_code,
    body_rows,
    coalesce(kept, 0) AS kept_rows
FROM (
    SELECT workbook_id, sheet, count(*) FILTER (row_index > 1) AS body_rows
    FROM sheet_rows
    GROUP BY ALL
)
LEFT JOIN header_positions USING (workbook_id, sheet)
LEFT JOIN (
    SELECT workbook_id, sheet, count(*) AS kept
    FROM parsed_rows
    WHERE loadable AND region <> ''
    GROUP BY ALL
) USING (workbook_id, sheet)
