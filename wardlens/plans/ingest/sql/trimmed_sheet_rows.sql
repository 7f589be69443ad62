-- Sheet rows with the text of each cell trimmed.
SELECT
    *,
    list_transform(cells, lambda c: regexp_replace(
        coalesce(c.text, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    )) AS texts
FROM sheet_rows
