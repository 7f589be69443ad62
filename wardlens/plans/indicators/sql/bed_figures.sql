-- The bed table in wide form.
SELECT
    publisher_id,
    region,
    dimension_1,
    year,
    max(value) FILTER (measure = 'Aufgestellte Betten insgesamt') AS beds,
    max(value) FILTER (measure = 'Aufgestellte Betten darunter Intensivbetten') AS icu_beds,
    max(value) FILTER (measure = 'Nutzungsgrad der Betten insgesamt') AS utilization_pct
FROM observations
WHERE table_code = '23111-09'
GROUP BY ALL
