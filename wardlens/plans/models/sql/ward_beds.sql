-- The beds by owner and ward, totals included, that rake_ward_beds starts from.
SELECT publisher_id, region, year, dimension_1, dimension_2, max(value) AS beds
FROM observations
WHERE table_code = '23111-05'
  AND measure = 'Betten nach Stationsart'
  AND dimension_1 IS NOT NULL
  AND dimension_2 IS NOT NULL
  AND value > 0
GROUP BY ALL
