-- The staff table in wide form.
SELECT
    publisher_id,
    region,
    dimension_1,
    year,
    max(value) FILTER (measure = 'Vollkräfte im Jahresdurchschnitt insgesamt') AS fte_total,
    max(value) FILTER (measure = 'Vollkräfte im Jahresdurchschnitt ärztliches Personal')
        AS fte_physicians,
    max(value) FILTER (
        measure = 'Vollkräfte im Jahresdurchschnitt Nichtärztliches Personal davon Pflegedienst'
    ) AS fte_nursing
FROM observations
WHERE table_code = '23111-12'
GROUP BY ALL
