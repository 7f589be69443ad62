SELECT
    id, region, value, population,
    if(unit = 'Anzahl', round(value * 1e5 / nullif(population, 0) * 10) / 10 + 0, NULL) AS per_100k
FROM observations
LEFT JOIN states USING (region)
