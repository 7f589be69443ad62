SELECT
    workbook_id,
    publisher_id,
    edition,
    nullif(
        first(workbook_id)
            OVER (PARTITION BY publisher_id, content ORDER BY received_at, workbook_id),
        workbook_id
    ) AS repeat_of,
    EXISTS (
        FROM workbooks AS other
        WHERE other.publisher_id = w.publisher_id
          AND other.edition > w.edition
          AND other.received_at < w.received_at
    ) AS outdated
FROM workbooks AS w
