SELECT
    publisher_id,
    year,
    max(value) FILTER (measure = 'Krankenhäuser insgesamt') AS hospitals,
    max(value) FILTER (measure = 'Krankenhäuser aufgestellte Betten insgesamt') AS beds,
    max(value) FILTER (measure = 'Patientenbewegung Fallzahl') AS cases,
    max(value) FILTER (measure = 'Patientenbewegung durchschnittliche Verweildauer')
        AS avg_length_of_stay_days,
    max(value) FILTER (measure = 'Patientenbewegung durchschnittliche Bettenauslastung')
        AS bed_occupancy_pct
FROM observations
WHERE table_code = '23111-01'
  AND region = 'Deutschland'
  AND unit IN ('Anzahl', 'in Tagen', 'in Prozent')
GROUP BY ALL
