-- The position of each field in every sheet that has a first row.
-- uses: trimmed_sheet_rows
SELECT
    workbook_id,
    sheet,
    max(pos) FILTER (name = 'Gebiet')::INT AS region_pos,
    max(pos) FILTER (name = 'Wertmerkmal')::INT AS measure_pos,
    max(pos) FILTER (name = 'Jahr')::INT AS year_pos,
    max(pos) FILTER (name = 'Masseinheit')::INT AS unit_pos,
    max(pos) FILTER (name = 'Wert')::INT AS value_pos,
    max(pos) FILTER (name = 'Statistik_Name')::INT AS statistic_pos,
    (list(pos ORDER BY pos) FILTER (starts_with(name, 'Merkmal_')))[1]::INT AS dimension_1_pos,
    (list(pos ORDER BY pos) FILTER (starts_with(name, 'Merkmal_')))[2]::INT AS dimension_2_pos,
    count(name) AS header_cells,
    count(*) FILTER (name <> '') AS named_headers
FROM (
    SELECT workbook_id, sheet, unnest(texts) AS name, unnest(range(1, len(texts) + 2)) AS pos
    FROM trimmed_sheet_rows
    WHERE row_index = 1
)
GROUP BY workbook_id, sheet
